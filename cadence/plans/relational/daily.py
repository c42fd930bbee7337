"""Relational users maintained day by day as keyed upserts, and the relational constraint report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.merge import upsert_columns
from cadence.operators.quality import rule_violations
from cadence.operators.select import filter_plays
from cadence.plans.relational.builders import ARRIVAL, build_artists, build_songs, build_users, match_plays
from cadence.plans.relational.load import SPECS
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.files import write_partitioned
from cadence.sources import tables

USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level")


def user_rows(log: DataFrame) -> DataFrame:
    """Plays with a numeric user id, as user rows with their arrival position and file day."""
    return filter_plays(log).where(F.col("userId").rlike(r"^[0-9]+$")).select(
        *ARRIVAL,
        F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1)).alias("file_day"),
        F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def apply_daily_upserts(spark: SparkSession, log: DataFrame, target: str, days_per_batch: int = 1) -> DataFrame:
    """Apply the log's plays to a users table, one batch of file days at a time, in day order.

    The plays are first written once, partitioned by file day, so each batch
    reads only its own days instead of scanning the whole log again.  After
    every batch the whole table is stored as a new version under
    ``<target>/version=<last day>`` and read back, so each version is readable
    and consistent on its own and the next batch starts from stored data (no
    growing lineage).  New users insert their row; known users keep their names
    and gender and take the level of their last play of the batch.
    """
    by_day = f"{target}/plays_by_day"
    # A busy day is written by many tasks.
    write_partitioned(user_rows(log), by_day, ["file_day"], salt=8)
    rows = spark.read.parquet(by_day)
    days = [r[0] for r in rows.select("file_day").distinct().orderBy("file_day").collect()]
    users = spark.createDataFrame([], "user_id int, first_name string, last_name string, gender string, level string")
    for start in range(0, len(days), max(1, days_per_batch)):
        batch_days = days[start : start + days_per_batch]
        batch = rows.where(F.col("file_day").isin(batch_days)).drop("file_day")
        merged = upsert_columns(users, batch, ["user_id"], ["level"], ARRIVAL)
        path = f"{target}/version={batch_days[-1].isoformat()}"
        merged.write.mode("overwrite").parquet(path)
        users = spark.read.parquet(path)
    return users.select(*USER_COLUMNS)


def users_daily_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The users table after applying every day of the log as keyed upserts, in day order."""
    configure(spark)
    target = target or fresh_dir(spark, "users_daily_upsert", input_tag(root))
    return apply_daily_upserts(spark, tables.listen_log(spark, root), target)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the relational candidates that would break each NOT NULL or width rule."""
    configure(spark)
    log, catalog = tables.listen_log(spark, root), tables.song_catalog(spark, root)
    songs, artists = build_songs(catalog), build_artists(catalog)
    plays = filter_plays(log).select(
        *ARRIVAL, "ts", "userId", "level", "location", "userAgent", "song", "artist", "length"
    )
    fact = match_plays(plays, songs, artists).select(
        "ts", "userId", "level", "song_id", "artist_id", "location", F.col("userAgent").alias("user_agent")
    ).withColumnRenamed("ts", "start_time").withColumnRenamed("userId", "user_id")
    spec = SPECS["songplays"]
    parts = [
        rule_violations(
            fact, "songplays", spec.not_null, spec.widths,
            {"user_id": F.col("user_id").isNull() | (F.col("user_id") == F.lit(""))},
        ),
        rule_violations(build_users(log), "users", (), SPECS["users"].widths),
        rule_violations(songs, "songs", (), SPECS["songs"].widths),
        rule_violations(artists, "artists", (), SPECS["artists"].widths),
    ]
    return reduce(DataFrame.unionByName, parts)
