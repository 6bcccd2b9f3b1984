"""Allow or block URLs by rules for hosts and paths: a range join by sorted sweep.

Hosts are turned round (``www.example.org`` becomes ``org.example.www.``), so a host and all its
subdomains are one interval of the sorted keys, and the intervals of two rules are nested or
apart. URLs and rules are dealt out by ranges of keys; a rule goes to every range that its
interval meets. In each range one pass in key order keeps a stack of the rules around the
current key, and so finds all rules for a URL's host without a search.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: URLs whose keys set the ranges; one for each value of a hash.
_SAMPLES = 4096


def _host_key(host):
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def filter_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path
    starts with the rule's. Of several, the longest (host and path together, then host) wins, and ``rule`` is
    its host and path; without one, ``rule`` is null and ``verdict`` is ``default``. Repeated rules count
    once, of contradicting ones the verdict first in the alphabet; rules with nulls are ignored.
    The host is lower-cased. A missing URL or one without ``://`` has an empty host and path.
    """
    parts = r"://([^/?#]*)([^?#]*)"
    address = F.coalesce(url, F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"),
        F.translate(F.regexp_extract(address, parts, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"),
    )
    # The hash after the host lets a frequent host be cut into several ranges.
    spread = F.hex(F.xxhash64("key", "path"))
    rows = rows.withColumn("place", F.concat(_host_key("host"), F.lit("\0"), F.lpad(spread, 16, "0")))
    ranges = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chance = F.xxhash64("place", F.lit(1))
    sample = rows.groupBy(F.pmod(chance, F.lit(_SAMPLES)).alias("class")).agg(F.min_by("place", chance).alias("place"))
    places = sorted(row.place for row in sample.collect())
    bounds = sorted({places[len(places) * i // ranges] for i in range(1, ranges)}) if places else []

    schema = T.StructType(
        [
            T.StructField("range", T.IntegerType()),
            T.StructField("place", T.StringType()),
            T.StructField("verdict", T.StringType()),
            T.StructField("host", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("key", pages.schema[key].dataType),
        ]
    )

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put each URL into its range, and each rule into all ranges that its interval meets."""
        for batch in batches:
            rows, ranges = [], []
            for i, (place, verdict) in enumerate(zip(batch["place"].to_pylist(), batch["verdict"].to_pylist(), strict=True)):
                first = bisect_right(bounds, place)
                last = first if verdict is None else bisect_right(bounds, place[:-1] + "/")
                ranges += range(first, last + 1)
                rows += [i] * (last + 1 - first)
            dealt = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *dealt.columns], schema.names)

    out = T.StructType([schema["key"], *(T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict"))])

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stack = None, []
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("range", "place", "verdict", "host", "path"))
            urls, found = [], []
            for i, (part, place, verdict, host, path) in enumerate(zip(*columns, strict=True)):
                if part != current:
                    current, stack = part, []
                while stack and not place.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1][0] != place:
                        stack.append((place, host, {}))
                    stack[-1][2].setdefault(path, verdict)
                else:
                    urls.append(i)
                    found.append(_longest(stack, path) or (None, default))
            rows = batch.take(pa.array(urls, pa.int64()))
            names = [pa.array([one[n] for one in found], pa.string()) for n in (0, 1)]
            yield pa.RecordBatch.from_arrays([rows["key"], rows["host"], rows["path"], *names], out.names)

    fields = ("place", "verdict", "host", "path", "key")
    cleaned = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna().distinct()
    cleaned = cleaned.withColumn("place", _host_key("host")).withColumn("key", F.lit(None).cast(schema["key"].dataType))
    both = rows.withColumn("verdict", F.lit(None).cast("string")).select(*fields).unionByName(cleaned.select(*fields))
    dealt = both.mapInArrow(deal, schema).repartition("range").sortWithinPartitions("range", "place", "path", "verdict")
    return dealt.mapInArrow(sweep, out).withColumnRenamed("key", key)


def _longest(stack: list[tuple[str, str, dict[str, str]]], path: str) -> tuple[str, str] | None:
    """Rule and verdict of the longest rule on the stack whose path begins the given one."""
    best, most = None, (-1, -1)
    for _, host, paths in stack:
        for size in sorted({len(start) for start in paths if len(start) <= len(path)}, reverse=True):
            if path[:size] in paths:
                if (len(host) + size, len(host)) > most:
                    best, most = (host + path[:size], paths[path[:size]]), (len(host) + size, len(host))
                break
    return best
