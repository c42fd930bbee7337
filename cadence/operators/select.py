"""Projections and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.casts import blank_to_null

PLAY_PAGE = "NextSong"  # the page value that marks a song play (case-sensitive)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (source -> output name), in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def project_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep columns by position and give them new names."""
    cols = df.columns
    return df.select(*[F.col(cols[i]).alias(n) for i, n in zip(positions, names)])


def filter_plays(log: DataFrame) -> DataFrame:
    """Song plays: rows whose page is exactly ``NextSong``."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; empty strings pass."""
    cond = None
    for c in cols:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    return df if cond is None else df.where(cond)


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is exactly the empty string (or NULL); whitespace passes."""
    return df.where(F.col(col) != F.lit(""))


def filter_by_key(df: DataFrame, **equals) -> DataFrame:
    """Conjunction of equalities; a NULL value matches nothing."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == (value if hasattr(value, "_jc") else F.lit(value)))
    return df.where(cond)


def blanks_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every (or each named) string column: empty or whitespace-only text becomes NULL."""
    names = cols if cols is not None else [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    names = set(names)
    return df.select(*[blank_to_null(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])
