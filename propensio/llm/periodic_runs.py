"""Stretches of text that repeat the same few words over and over.

The words of a text are compressed with Re-Pair: the most frequent pair of neighbours becomes a
rule and is replaced everywhere, until no pair occurs twice. A rule's text is then looked at
once, for runs across the seam between its two halves, and what is found holds wherever the rule
was put. What is left of the text at the end is halved again and again in the same way. Every
run crosses the seam of the smallest part that holds it, so none is missed.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.llm.packed_rows import slices, texts_of

_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
#: Bytes of a word's number.
_UNIT = 4


def pair_rules(ids: Sequence[int]) -> tuple[list[tuple[list[int], int, int]], list[int]]:
    """Re-Pair over ``ids``: its rules, and where the symbols that remain begin.

    A rule is the places where it was put (ascending), the length of its left half and its whole length,
    all counted in ``ids``.
    """
    end = len(ids)
    counts = Counter(zip(ids, ids[1:], strict=False))
    places: dict[tuple[int, int], list[int]] = {pair: [] for pair, times in counts.items() if times > 1}
    for at, pair in enumerate(zip(ids, ids[1:], strict=False)):
        if pair in places:
            places[pair].append(at)
    symbols: list[int | None] = list(ids)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    # Among equally frequent pairs the oldest goes first, which keeps the halves of a rule alike in length.
    turns, names = count(), count(max(ids, default=0) + 1)
    queue = [(-len(where), next(turns), pair) for pair, where in places.items()]
    heapify(queue)
    rules = []
    while queue:
        expected, turn, pair = heappop(queue)
        live, free = [], 0
        for at in places[pair]:
            if at >= free and symbols[at] == pair[0] and after[at] < end and symbols[after[at]] == pair[1]:
                live.append(at)
                free = after[after[at]]
        if len(live) < -expected:
            if len(live) > 1:
                heappush(queue, (-len(live), turn, pair))
            continue
        name, first = next(names), live[0]
        rules.append((live, after[first] - first, after[after[first]] - first))
        for at in live:
            middle = after[at]
            symbols[at], symbols[middle], after[at] = name, None, after[middle]
            if after[at] < end:
                before[after[at]] = at
        fresh: dict[tuple, list[int]] = {}
        for at in live:
            if before[at] >= 0 and symbols[before[at]] != name:
                fresh.setdefault((symbols[before[at]], name), []).append(before[at])
            if after[at] < end:
                fresh.setdefault((name, symbols[after[at]]), []).append(at)
        for new, where in fresh.items():
            if len(where) > 1:
                places[new] = where
                heappush(queue, (-len(where), next(turns), new))
    starts, at = [], 0
    while at < end:
        starts.append(at)
        at = after[at]
    return rules, starts


def _alike(part: Callable[[int, int], bytes], a: int, b: int, most: int, way: int) -> int:
    """How many words from ``a`` and from ``b`` on are equal, up to ``most``; backwards if ``way`` is -1."""
    done, step = 0, 4
    while done < most:
        step = min(step, most - done)
        first, last = sorted((way * done, way * (done + step)))
        if part(a + first, a + last) == part(b + first, b + last):
            done, step = done + step, 2 * step
        elif step == 1:
            break
        else:
            step //= 2
    return done


def runs_across(data: bytes, low: int, seam: int, high: int, least: int, times: int) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of the runs between ``low`` and ``high`` that have words on both sides of ``seam``.

    Such a run has two whole periods on one side of the seam, as it has four or more. So the words
    next to the seam recur one period away, which gives the periods to try, in steps of doubling length.
    """

    def part(first: int, last: int) -> bytes:
        return data[_UNIT * first : _UNIT * last]

    found: dict[tuple[int, int], int] = {}
    longest, width = (high - low) // times, 1
    while width <= longest:
        for forward in (True, False):
            most = min(longest, 2 * width - 1, ((high - seam) if forward else (seam - low)) // 2)
            block = part(seam, seam + width) if forward else part(seam - width, seam)
            # A longer period can't repeat twice inside a run that is known already.
            known = max((end - seam if forward else seam - start for start, end in found), default=0)
            period = max(width, known // 2 + 1)
            while period <= most:
                if forward:
                    place = data.find(block, _UNIT * (seam + period), _UNIT * min(high, seam + 3 * width - 1))
                    period, rest = (place // _UNIT - seam, place % _UNIT)
                else:
                    place = data.rfind(block, _UNIT * max(low, seam - 3 * width + 1), _UNIT * (seam - period))
                    period, rest = (seam - width - -(-place // _UNIT), place % _UNIT)
                if place < 0 or period > most:
                    break
                if rest:  # between two words
                    period += 1
                    continue
                a = seam if forward else seam - period
                b = a + period
                end, start = b + _alike(part, a, b, high - b, 1), a - _alike(part, a, b, a - low, -1)
                if start < seam < end and end - start >= max(least, times * period):
                    found[start, end] = min(period, found.get((start, end), period))
                    known = max(known, end - seam if forward else seam - start)
                period = max(period + 1, known // 2 + 1)
        width *= 2
    return [(period, start, end) for (start, end), period in found.items()]


def periodic_runs(words: Sequence[bytes], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in ``words``, by start and period.

    A run is a stretch of at least ``least`` words and ``times`` (four or more) periods, in which words one
    period apart are equal and which can't be longer. Its period is the smallest possible.
    """
    if times < 4:
        raise ValueError("a run must have at least four periods")
    if len(set(zip(words, words[1:], strict=False))) >= len(words) - 1:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    data = array("I", ids).tobytes()
    rules, starts = pair_rules(ids)
    found = []
    for places, left, length in rules:
        if length >= least:
            first = places[0]
            for period, start, end in runs_across(data, first, first + left, first + length, least, times):
                found += [(period, start - first + at, end - first + at) for at in places]
    again = {pair for pair, n in Counter(zip(ids, ids[1:], strict=False)).items() if n > 1}
    starts.append(len(ids))
    for number in range(1, len(starts) - 1):
        seam = starts[number]
        if (ids[seam - 1], ids[seam]) in again:  # two words inside a run recur
            reach = number & -number  # of the halved part whose middle this is
            high = starts[min(number + reach, len(starts) - 1)]
            found += runs_across(data, starts[number - reach], seam, high, least, times)
    merged: list[tuple[int, int, int]] = []
    for period, start, end in sorted(found):
        if merged and merged[-1][0] == period and start <= merged[-1][2] - period:
            merged[-1] = (period, merged[-1][1], max(end, merged[-1][2]))
        else:
            merged.append((period, start, end))
    return sorted((start, end - start, period) for period, start, end in merged)


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """All rows of ``docs`` with their runs, and their texts with one period of each run.

    Words are separated by white space. Adds ``n_words`` (long), ``runs`` (array of ``start``, ``length`` and
    ``period``, in words from 0, by start and period) and ``collapsed``: the words outside runs and the first
    period of each run, joined by one space. Missing and empty texts have no words, no runs
    and an empty ``collapsed``. Input columns with the names of added ones are replaced; keys play no part.
    """
    added = {"n_words": T.LongType(), "runs": _RUNS, "collapsed": T.StringType()}
    rows = docs.drop(*added)
    rows = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), rows[text].alias("text"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(name, kind) for name, kind in added.items())])

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, runs, texts = [], [], []
            for words in map(bytes.split, texts_of(batch, "text")):
                own = periodic_runs(words, least, times)
                sizes.append(len(words))
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in own])
                end, kept = 0, []
                for first, last in sorted((start + period, start + length) for start, length, period in own):
                    kept += words[end:first]
                    end = max(end, last)
                texts.append(b" ".join(kept + words[end:]).decode())
            columns = [batch["row"], pa.array(sizes, pa.int64()), pa.array(runs, _ARROW_RUNS), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(look, schema).select("row.*", *added)
