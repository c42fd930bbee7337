"""Builders of the hourly-refresh tables and the queries that run them on an input folder.

The builders take a log with the wire column names (``artist``, ``firstName``,
``itemInSession`` ... ``userId``), either the typed log table or lines staged
from raw JSON, so the same code serves full reloads, incremental loads and
backfills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_second, md5_key, round_half_away, weekday_sunday0
from cadence.operators.joins import left_join_title_artist_length
from cadence.operators.select import filter_plays
from cadence.session import configure
from cadence.sources import tables

SONGPLAY_COLUMNS = (
    "playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location", "user_agent",
)


def _user_int(c: str = "userId"):
    """``userId`` as int; empty text gives NULL."""
    return F.col(c).try_cast("int")


def build_songplays(log: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every play left-joined to all catalog records with equal title, artist name and rounded length.

    ``keep`` names extra log columns carried through to the output (after the fact columns).
    """
    plays = filter_plays(log).select(
        *keep,
        epoch_ms_to_second("ts").alias("start_time"),
        _user_int().alias("userid"),
        "level",
        F.col("sessionId").cast("int").alias("sessionid"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        round_half_away(F.col("length")).alias("__length"),
    )
    cat = catalog.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select(
        "title",
        "artist_name",
        round_half_away(F.col("duration")).alias("__duration"),
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
    )
    joined = left_join_title_artist_length(plays, cat, "__length", "__duration")
    return joined.select(
        md5_key("sessionid", "start_time").alias("playid"),
        "start_time", "userid", "level", "songid", "artistid", "sessionid", "location", "user_agent", *keep,
    )


def build_users(log: DataFrame, *per: str) -> DataFrame:
    """Distinct user rows of plays, NULL ids kept; with further log columns ``per``, distinct within their values."""
    return filter_plays(log).select(
        _user_int().alias("userid"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *per,
    ).distinct()


def build_songs(catalog: DataFrame) -> DataFrame:
    """Distinct catalog song rows with whole-second durations, NULL ids kept."""
    return catalog.select(
        F.col("song_id").alias("songid"),
        "title",
        F.col("artist_id").alias("artistid"),
        F.col("year").cast("int").alias("year"),
        round_half_away(F.col("duration")).alias("duration"),
    ).distinct()


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows with whole-degree coordinates, NULL ids kept."""
    return catalog.select(
        F.col("artist_id").alias("artistid"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        round_half_away(F.col("artist_latitude")).alias("lattitude"),
        round_half_away(F.col("artist_longitude")).alias("longitude"),
    ).distinct()


def build_time(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every fact row (not deduplicated); month and weekday as text, Sunday '0'."""
    t = F.col("start_time")
    return songplays.select(
        "start_time",
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("string").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_sunday0(t).cast("string").alias("weekday"),
    )


# Queries over an input folder -------------------------------------------------


def hourly_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fact: every play left-joined on title, artist and rounded length, keyed by an MD5."""
    configure(spark)
    return build_songplays(tables.listen_log(spark, root), tables.song_catalog(spark, root))


def hourly_users(spark: SparkSession, root: str) -> DataFrame:
    """Hourly users: distinct user rows of plays, NULL ids kept."""
    configure(spark)
    return build_users(tables.listen_log(spark, root))


def hourly_songs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly songs: distinct catalog songs with whole-second durations, NULL ids kept."""
    configure(spark)
    return build_songs(tables.song_catalog(spark, root))


def hourly_artists(spark: SparkSession, root: str) -> DataFrame:
    """Hourly artists: distinct artists with whole-degree coordinates, NULL ids kept."""
    configure(spark)
    return build_artists(tables.song_catalog(spark, root))


def hourly_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly time: calendar parts of every fact row, not deduplicated."""
    configure(spark)
    return build_time(hourly_songplays(spark, root))
