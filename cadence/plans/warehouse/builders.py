"""Builders of the warehouse star tables and the queries that run them on an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import calendar_parts, epoch_ms_to_timestamp, truncate_to_second, weekday_sunday0
from cadence.operators.joins import join_title_artist
from cadence.operators.keys import monotonic_key
from cadence.operators.select import blanks_to_null
from cadence.session import configure
from cadence.sources import tables

FACT_COLUMNS = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")


def stage_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog as staged: empty or whitespace-only strings become NULL."""
    return blanks_to_null(catalog)


def stage_events(log: DataFrame) -> DataFrame:
    """The typed activity log as staged: blank strings become NULL, ``userId`` becomes int, ``ts`` a timestamp."""
    staged = blanks_to_null(log)
    return staged.withColumn("userId", F.col("userId").try_cast("int")).withColumn(
        "start_time", epoch_ms_to_timestamp("ts")
    )


def build_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Staged events inner-joined to staged catalog records on title and artist name, distinct, keyed.

    Catalog records that repeat are reduced before the join; the final DISTINCT
    removes events that repeat within a second.
    """
    ev = events.select(
        "song", "artist",
        truncate_to_second("start_time").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    cat = catalog.select("title", "artist_name", "song_id", "artist_id").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    ).distinct()
    joined = join_title_artist(ev, cat)
    facts = joined.select(*FACT_COLUMNS).distinct()
    return monotonic_key(facts, "songplay_id").select("songplay_id", *FACT_COLUMNS)


def build_users(events: DataFrame) -> DataFrame:
    """Distinct user rows of all events with a user id."""
    return events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def build_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song rows of staged catalog records with a song id."""
    return catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
        F.col("duration").cast("double").alias("duration"),
    ).distinct()


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows of staged catalog records with an artist id."""
    return catalog.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("double").alias("latitude"),
        F.col("artist_longitude").cast("double").alias("longitude"),
    ).distinct()


def build_time(events: DataFrame) -> DataFrame:
    """Distinct event timestamps (milliseconds kept) with calendar parts, Sunday = 0."""
    starts = events.where(F.col("start_time").isNotNull()).select("start_time").distinct()
    return starts.select("start_time", *calendar_parts("start_time", weekday="sunday0"))


def build_plays_by_weekday(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per weekday through the time dimension, with the time keys cut to seconds.

    The time table is reduced to its distinct whole seconds and used as a
    semi-join filter, so each fact row counts once however many time rows share
    its second.  All rows of one second share the weekday, which is then taken
    from the fact's own start_time.
    """
    seconds = time.select(truncate_to_second("start_time").alias("start_time")).distinct()
    kept = songplays.where(F.col("start_time").isNotNull()).join(seconds, "start_time", "left_semi")
    return kept.groupBy(weekday_sunday0("start_time").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays")
    )


# Queries over an input folder -------------------------------------------------


def _inputs(spark: SparkSession, root: str):
    configure(spark)
    return stage_events(tables.listen_log(spark, root)), stage_catalog(tables.song_catalog(spark, root))


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact from the typed log and the catalog."""
    events, catalog = _inputs(spark, root)
    return build_songplays(events, catalog)


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse users: distinct user rows of all events with a user id (a level change gives two rows)."""
    events, _ = _inputs(spark, root)
    return build_users(events)


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse songs: distinct song rows of catalog records with a song id, blanks as NULL."""
    _, catalog = _inputs(spark, root)
    return build_songs(catalog)


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse artists: distinct artist rows of catalog records with an artist id, blanks as NULL."""
    _, catalog = _inputs(spark, root)
    return build_artists(catalog)


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse time: each distinct event timestamp of the log (milliseconds kept), weeks from Sunday."""
    configure(spark)
    log = tables.listen_log(spark, root).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return build_time(log)


def warehouse_plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per weekday (Sunday 0) through the time dimension."""
    events, catalog = _inputs(spark, root)
    log = tables.listen_log(spark, root).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return build_plays_by_weekday(build_songplays(events, catalog), build_time(log))
