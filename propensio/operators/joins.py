"""Feature lookups and request enrichment.

Both are single joins on the creator key with exact text comparison. Requested ids are
de-duplicated (a partial aggregate) before the lookup, so a creator named in a third of
all requests is one key on the lookup's probe side. The enrichment keeps every matching
pair; a hot key there is split at run time by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.functions.columns import col


class ColumnClashError(ValueError):
    """Both sides of a join carry a non-key column of the same name."""


def lookup_features(features: DataFrame, requested_ids: DataFrame, key: str = "channel_id") -> DataFrame:
    """Feature rows whose key equals some requested id; each row once, all versions kept.

    NULL ids never match; an empty request list gives no rows.
    """
    ids = requested_ids.select(col(key)).where(col(key).isNotNull()).distinct()
    return features.join(ids, key, "left_semi")


def enrich_requests(requests: DataFrame, features: DataFrame, key: str = "channel_id") -> DataFrame:
    """Every (request row, feature row) pair with equal keys: request columns first, then
    the feature columns other than the key. Clashing column names raise."""
    clash = (set(requests.columns) & set(features.columns)) - {key}
    if clash:
        raise ColumnClashError(f"columns on both sides: {sorted(clash)}")
    feats = features.where(col(key).isNotNull())
    joined = requests.join(feats, key, "inner")
    return joined.select(*[col(c) for c in requests.columns], *[col(c) for c in features.columns if c != key])


def latest_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key, kept whole.

    A ``max`` over a struct led by the ordering column is a partial aggregate, so a key
    with millions of versions is reduced map-side. Ties on ``order_col`` go to the
    greatest remaining values, deterministically; values are never mixed across rows.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(col(order_col).alias("_o"), *[col(c).alias(f"_c{i}") for i, c in enumerate(others)])
    best = df.groupBy(col(key)).agg(F.max(packed).alias("_b"))
    rebuilt = {key: col(key), order_col: F.col("_b._o")}
    rebuilt.update({c: F.col(f"_b._c{i}") for i, c in enumerate(others)})
    return best.select(*[rebuilt[c].alias(c) for c in df.columns])


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a table of groups to their rows; a missing key is a group like any other, as in ``groupBy``."""
    names = {key: f"_of_{at}" for at, key in enumerate(keys)}
    groups = groups.withColumnsRenamed(names)
    if not names:
        return rows.join(groups, F.lit(True), how)
    return rows.join(groups, reduce(and_, [col(k).eqNullSafe(F.col(n)) for k, n in names.items()]), how).drop(*names.values())
