"""Run caller-supplied SQL or a DataFrame function over named input tables, with parameters."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cadence.session import configure
from cadence.sources import tables


def run_transform(
    spark: SparkSession,
    sql_or_fn: str | Callable[..., DataFrame],
    inputs: Mapping[str, DataFrame],
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``sql_or_fn`` over ``inputs``.

    SQL text sees each input under its name (``{name}`` placeholders are bound
    to the DataFrames) and named parameters as ``:param`` markers, bound by
    Spark rather than pasted into the text.  A function is called with the
    inputs and parameters as keyword arguments.
    """
    params = dict(params or {})
    if callable(sql_or_fn):
        return sql_or_fn(**inputs, **params)
    return spark.sql(sql_or_fn, args=params, **inputs)


# An example transform: events per subscription level for one page (a parameter), with how many
# of them name a catalog song.
PLAYS_PER_LEVEL_SQL = """
SELECT l.level, count(*) AS events, count(DISTINCT l.userId) AS users,
       count(c.title) AS catalog_matches
FROM {listen_log} l
LEFT JOIN (SELECT DISTINCT title, artist_name FROM {song_catalog}) c
  ON l.song = c.title AND l.artist = c.artist_name
WHERE l.page = :page
GROUP BY l.level
"""


def run_transform_example(spark: SparkSession, root: str, page: str = "NextSong") -> DataFrame:
    """The example transform over an input folder's log and catalog."""
    configure(spark)
    inputs = {"listen_log": tables.listen_log(spark, root), "song_catalog": tables.song_catalog(spark, root)}
    return run_transform(spark, PLAYS_PER_LEVEL_SQL, inputs, {"page": page})
