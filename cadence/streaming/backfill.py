"""Backfill: rebuild the hourly fact rows of a range of file days, leaving other days untouched.

A log row belongs to the day in its file's name, not to its event time, so late
rows are rebuilt with the day they were filed under.  The target is partitioned
by ``file_day``.  Days of the range that have rows are replaced with dynamic
partition overwrite in one write; days of the range that have none are emptied
with a static ``INSERT OVERWRITE ... PARTITION`` of no rows.  Running the same
backfill twice leaves the same target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.select import filter_plays
from cadence.plans.hourly.builders import build_songplays
from cadence.plans.validation.inputs import file_day
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.files import write_partitions_dynamic
from cadence.sources import tables
from cadence.streaming.logs import read_or_empty

FACT_COLUMNS = (
    ("playid", "string"), ("start_time", "timestamp"), ("userid", "int"), ("level", "string"), ("songid", "string"),
    ("artistid", "string"), ("sessionid", "int"), ("location", "string"), ("user_agent", "string"),
)


def _ensure_table(spark: SparkSession, name: str, target: str) -> None:
    cols = ", ".join(f"`{c}` {t}" for c, t in FACT_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, file_day date) USING parquet PARTITIONED BY (file_day) "
        f"LOCATION '{target}'"
    )


def backfill(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, first_day: dt.date, last_day: dt.date, target: str,
    table: str = "cadence_backfill_target",
) -> DataFrame:
    """Rebuild the days ``first_day``..``last_day`` (inclusive) in ``target``; returns the rows of the range."""
    rows = log.withColumn("file_day", file_day("src_file")).where(
        F.col("file_day").between(F.lit(first_day), F.lit(last_day))
    )
    fact = build_songplays(rows, catalog, keep=("file_day",))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    _ensure_table(spark, table, target)
    spread = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    write_partitions_dynamic(fact, target, ["file_day"], salt=spread)
    # Every play gives at least one fact row, so the log alone tells which days have any.
    with_rows = {r[0] for r in filter_plays(rows).select("file_day").distinct().collect()}
    day = first_day
    cols = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in FACT_COLUMNS)
    while day <= last_day:
        if day not in with_rows:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (file_day = DATE'{day.isoformat()}') "
                f"SELECT {cols} WHERE false"
            )
        day += dt.timedelta(days=1)
    schema = ", ".join(f"{c} {t}" for c, t in (*FACT_COLUMNS, ("file_day", "date")))
    stored = read_or_empty(spark, target, schema)
    return stored.where(F.col("file_day").between(F.lit(first_day), F.lit(last_day))).select(
        *[c for c, _ in FACT_COLUMNS], "file_day"
    )


def backfill_days(
    spark: SparkSession, root: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Backfill an input folder's log into a day-partitioned fact; by default every file day of the log."""
    configure(spark)
    log = tables.listen_log(spark, root)
    if first_day is None or last_day is None:
        span = log.select(file_day("src_file").alias("d")).agg(F.min("d"), F.max("d")).first()
        first_day, last_day = first_day or span[0], last_day or span[1]
    target = target or fresh_dir(spark, "backfill_days", input_tag(root))
    tag = input_tag(target)
    return backfill(spark, log, tables.song_catalog(spark, root), first_day, last_day, target,
                    table=f"cadence_backfill_{tag}")
