"""Deduplication: whole rows, any row per key, first or last row per key in a stated order.

"First" and "last" are computed with ``min``/``max`` over a struct whose leading
fields are the order columns.  That is an ordinary aggregate, so Spark combines
it map-side before the shuffle: a key that holds a third of all rows still sends
at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT (NULLs equal); a key column can still repeat."""
    return df.distinct()


def dedup_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One arbitrary row per key."""
    return df.dropDuplicates(list(key))


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], last: bool) -> DataFrame:
    key = list(key)
    order = list(order)
    payload = [c for c in df.columns if c not in key]
    ordered = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in payload])
    agg = F.max(packed) if last else F.min(packed)
    picked = df.groupBy(*key).agg(agg.alias("__pick"))
    return picked.select(*key, *[F.col(f"__pick.{c}").alias(c) for c in payload]).select(*df.columns)


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ``order`` (ascending, NULLs first)."""
    return _pick(df, key, order, last=False)


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row per key in ``order`` (ascending, NULLs first), i.e. the last write wins."""
    return _pick(df, key, order, last=True)
