"""Remove byte strings that an earlier document has, too, with suffix arrays.

Text that may recur is found by its phrases (see ``shared_phrases``): a phrase that an earlier
document has as a whole goes as a whole. The texts of all other phrases whose anchor has
several forms are dealt out into shards by anchor. Each shard gets a suffix array by induced
sorting. Where neighbours in it share ``window`` bytes or more, the same string stands at
several places, and the document with the smallest id keeps it. Text around an anchor in very
many surroundings is compared window by window instead, so that it spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from propensio.llm.packed_rows import (
    ROWS,
    answered,
    bundle,
    gathered,
    get,
    ids_of,
    message,
    place_rows,
    put,
    read_rows,
    texts_of,
    unbundle,
)
from propensio.llm.shared_phrases import COPIED, COPIES, OPEN, PhraseFinder, settle, share_phrases, spread
from propensio.llm.suffix_arrays import common_prefixes, suffix_array
from propensio.llm.word_arrays import byte_symbols, joined


def repeated_strings(text: np.ndarray, documents: np.ndarray, window: int) -> np.ndarray:
    """Positions where a string of ``window`` bytes starts that a document with a smaller number has, too.

    ``text`` holds pieces of documents, each followed by a 0; ``documents`` has a number for each byte.
    """
    # UTF-8 has no byte 255: it parts the pieces, so that the one 0 can end the text.
    parted = np.append(np.where(text == 0, 255, text), 0).astype(np.uint8)
    order = suffix_array(parted)
    # Strings across the end of a piece are no strings of a document.
    ends = np.flatnonzero(text == 0)
    fits = np.append(np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text)) >= window, False)
    order = order[fits[order]]
    if not len(order):
        return order
    shared = common_prefixes(parted, order, window)[order]
    groups = np.flatnonzero(np.concatenate(([True], shared[1:] < window)))
    owners = documents[order]
    least = np.minimum.reduceat(owners, groups)
    return np.sort(order[owners > np.repeat(least, np.diff(np.append(groups, len(order))))])


def joined_runs(copies: Sequence[Sequence[np.ndarray]]) -> bytes | None:
    """Runs of windows ``(starts, counts)`` in text order, neighbours joined; None if there are none."""
    if not copies:
        return None
    starts, counts = (np.concatenate(column).astype(np.uint32) for column in zip(*copies, strict=True))
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + counts)[order]
    new = np.concatenate(([True], starts[1:] != ends[:-1]))
    return put(starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] - starts[new])


def remove_shared_strings(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, anchor: int = 16, crowd: int = 10_000
) -> DataFrame:
    """The documents without the bytes of strings that start in an earlier document, too.

    A byte goes if a string of ``window`` bytes (UTF-8) that covers it also starts in a document with a
    smaller ``key``. Strings are judged on the input, not on what is left; none crosses documents.

    Returns all columns of ``docs`` but ``text``, with ``kept`` (binary, as cuts can fall inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (long, the maximal runs removed); input columns of these names are
    replaced. Missing texts are empty. Rows with a missing ``key`` come first; rows that share one count as one
    document. ``anchor`` (less than ``window``) and ``crowd``, the most phrases around one anchor that are
    compared in one task, only affect speed.
    """
    added = ("n_bytes", "n_removed", "n_spans")
    docs = docs.drop("kept", *added)
    blocks = place_rows(docs, key, text)

    def symbols_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = joined(texts)
        return byte_symbols(data), offsets[:-1], offsets[1:] - 1

    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    finder = PhraseFinder(key, text, symbols_of, window, anchor, within_document=False, crowd=crowd, shards=shards)
    answers = share_phrases(blocks, finder)

    def send_open(block: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        """Send the texts of open phrases to the shard of their anchor, and the windows of crowded ones to their own.

        What is known to be copied is sent along, joined into runs, so that the answers are needed only once.
        """
        known = []
        for kind, data in messages:
            if kind != ROWS:
                known.append((kind, data))
                continue
            copies = joined_runs([get(data, *COPIES) for kind, data in known if kind == COPIED])
            if copies is not None:
                yield message([(2 * shards + block % shards, COPIED, bundle(block, copies, b""))], "shard")
            if any(kind == OPEN for kind, _ in known):
                rows = read_rows(data)
                symbols, phrases, documents = finder.read(rows)
                opened, crowded = finder.unsettled(phrases, known)
                out = finder.deal_windows(block, symbols, phrases.take(crowded), documents[crowded])
                content = joined(texts_of(rows, text))[0].tobytes()
                starts, counts, documents = phrases.starts[opened], phrases.counts[opened], documents[opened]
                where = (phrases.anchors[opened] >> np.uint64(32)) % np.uint64(shards)
                order = np.argsort(where, kind="stable")
                cuts = np.searchsorted(where[order], np.arange(shards + 1))
                for shard in np.flatnonzero(np.diff(cuts)):
                    part = order[cuts[shard] : cuts[shard + 1]]
                    spans = zip(starts[part].tolist(), counts[part].tolist(), strict=True)
                    # Texts may hold a 0 byte; 254, which UTF-8 has not either, takes its place.
                    pieces = [content[s : s + n + window - 1].replace(b"\0", b"\xfe") for s, n in spans]
                    numbers = put(documents[part], starts[part].astype(np.uint32))
                    out.append((int(shard), OPEN, bundle(block, numbers, b"\0".join([*pieces, b""]))))
                yield message(out, "shard")

    def compare(shard: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        """Find the strings of a shard that an earlier document has."""
        if shard >= 2 * shards:
            for _, data in messages:
                block, copies, _ = unbundle(data)
                yield message([(block, OPEN, copies)])
            return
        if shard >= shards:
            yield from settle(messages, within_document=False)
            return
        numbers, pieces = [], []
        for _, data in messages:
            block, columns, text_of_block = unbundle(data)
            documents, starts = get(columns, np.int64, np.uint32)
            numbers.append((np.full(len(starts), block), documents, starts))
            pieces.append(text_of_block)
        content = np.frombuffer(b"".join(pieces), np.uint8)
        blocks, documents, starts = (np.concatenate(c) for c in zip(*numbers, strict=True))
        ends = np.flatnonzero(content == 0)
        sizes = np.diff(ends, prepend=-1)
        found = repeated_strings(content, np.repeat(documents, sizes), window)
        if len(found):
            piece = np.searchsorted(ends, found)
            places = (starts[piece] + found - (ends - sizes + 1)[piece]).astype(np.int64)
            order = np.lexsort((places, blocks[piece]))
            owners, places = blocks[piece][order], places[order]
            new = np.flatnonzero(np.r_[True, (places[1:] > places[:-1] + 1) | (owners[1:] != owners[:-1])])
            lasts = places[np.append(new[1:], len(places)) - 1]
            owners, firsts = owners[new], places[new]
            for block in np.unique(owners):
                own = owners == block
                counts = (lasts[own] - firsts[own] + 1).astype(np.uint32)
                yield message([(int(block), OPEN, put(firsts[own].astype(np.uint32), counts))])

    sent = answered(blocks, answers, send_open, "shard long, kind int, data binary")
    strings = gathered(sent, "shard", compare, "block long, kind int, data binary")

    names = [name for name in docs.columns if name != text]
    fields = [
        *(docs.schema[name] for name in names),
        T.StructField("kept", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in added),
    ]

    def remove(_: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        starts, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for kind, data in messages:
            if kind != ROWS:
                first, count = get(data, *COPIES) if kind == COPIED else get(data, np.uint32, np.uint32)
                starts.append(first.astype(np.int64))
                counts.append(count.astype(np.int64))
            else:
                rows = read_rows(data)
                texts = texts_of(rows, text)
                content, offsets = joined(texts)
                first = np.concatenate(starts)
                gone = spread(first, first + np.concatenate(counts) + window - 1, len(content))
                # A text's end is never covered, so runs of different texts never touch.
                before = np.concatenate(([0], np.cumsum(gone)))
                begun = np.concatenate(([0], np.cumsum(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                removed, spans = np.diff(before[offsets]), np.diff(begun[offsets])
                kept = []
                for i, old in enumerate(texts):
                    kept.append(content[offsets[i] : offsets[i + 1] - 1][~gone[offsets[i] : offsets[i + 1] - 1]].tobytes() if removed[i] else old)
                columns = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets) - 1), pa.array(removed), pa.array(spans)]
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in names), *columns], [*names, "kept", *added])

    return answered(blocks, strings, remove, T.StructType(fields))
