"""Suffix arrays of byte texts by induced sorting, in whole-array steps.

Suffixes are classified as smaller or larger than their successor. The leftmost of each run of
smaller ones (LMS) are sorted first; the order of all others follows from theirs in two
passes over the buckets of first bytes. A bucket is filled in a few array operations.
"""

from __future__ import annotations

import numpy as np

from propensio.llm.word_arrays import RunHash, byte_symbols


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte array in ascending order; the last byte must be its only 0."""
    if len(text) < 2:
        return np.arange(len(text))
    changes = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.append(np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    order = _induce(text, smaller, lms)
    order = order[is_lms[order]]
    # Name the sorted LMS substrings, equal ones alike, and sort their sequences of names.
    ends = np.minimum(np.append(lms[1:], len(text) - 1) + 1, len(text))
    hashes = RunHash(byte_symbols(text), 5).of(lms, ends)
    place = np.empty(len(text), np.int64)
    place[lms] = np.arange(len(lms))
    order = place[order]
    hashes = hashes[order]
    names = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1])))
    return _induce(text, smaller, lms[_sorted_names(order, names)])


def _sorted_names(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Suffix order of a sequence of names, given the places of its names in ascending order, and those names (``keys``).

    Each turn looks twice as far ahead, for suffixes that still tie.
    """
    count, reach = len(order), 1
    rank = np.full(count + 1, -1)  # the place of the first suffix that ties; past the end comes before all
    tied = np.arange(count)
    while len(tied):
        members = order[tied]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        groups = np.flatnonzero(new)
        sizes = np.diff(np.append(groups, len(tied)))
        rank[members] = np.repeat(tied[groups], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        members = order[tied]
        keys = rank[members] * (count + 1) + rank[np.minimum(members + reach, count)] + 1
        by_key = np.argsort(keys)
        order[tied], keys = members[by_key], keys[by_key]
        reach *= 2
    return order


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the LMS suffixes (or, for their substrings, any order)."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.empty(len(text), np.int64)
    used = np.flatnonzero(sizes).tolist()
    seeds = lms[np.argsort(text[lms], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[lms], minlength=256))

    def place(suffixes: np.ndarray, step: int, free: np.ndarray) -> None:
        """Put suffixes into the buckets of their first bytes, in order, from ``free`` on in direction ``step``."""
        first = text[suffixes]
        by_byte = np.argsort(first, kind="stable")
        first = first[by_byte]
        counts = np.bincount(first, minlength=256)
        within = np.arange(len(first)) - (np.cumsum(counts) - counts)[first]
        order[free[first] + step * within] = suffixes[by_byte]
        free += step * counts

    # Larger suffixes: from the smallest byte up, each bucket filled from its start.
    free = starts.copy()
    for byte in used:
        done = starts[byte]
        while done < free[byte]:
            batch, done = order[done : free[byte]] - 1, free[byte]
            batch = batch[batch >= 0]
            place(batch[~smaller[batch]], 1, free)
        batch = seeds[seed_ends[byte - 1] if byte else 0 : seed_ends[byte]] - 1
        place(batch[~smaller[batch]], 1, free)
    # Smaller suffixes: from the largest byte down, each bucket filled from its end.
    larger_ends, free = free, ends - 1
    for byte in reversed(used):
        done = ends[byte] - 1
        while done > free[byte]:
            batch, done = order[free[byte] + 1 : done + 1][::-1] - 1, free[byte]
            batch = batch[batch >= 0]
            place(batch[smaller[batch]], -1, free)
        batch = order[starts[byte] : larger_ends[byte]][::-1] - 1
        batch = batch[batch >= 0]
        place(batch[smaller[batch]], -1, free)
    order[0] = len(text) - 1
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position of the text, how many bytes its suffix shares with the one sorted before it, up to ``most``.

    In text order (permuted), so neighbouring positions read neighbouring bytes. ``order`` may leave
    suffixes out; they get 0.
    """
    size = len(text)
    shared = np.zeros(size, np.int64)
    if not len(order):
        return shared
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    # The eight bytes from each position on, as one number: its lowest set bit tells where two positions differ.
    padded = np.concatenate((text, np.zeros(most + 16, np.uint8)))
    words = np.ndarray(size + most + 8, "<u8", padded, strides=(1,))
    positions = np.flatnonzero(before >= 0)
    open_to, others = positions, before[positions]
    for done in range(0, most, 8):
        differ = words[open_to + done] ^ words[others + done]
        shared[open_to] = done + (np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        alike = differ == 0
        open_to, others = open_to[alike], others[alike]
    # The padding is no part of the text.
    return np.minimum(shared, np.minimum(most, size - np.maximum(np.arange(size), before)))
