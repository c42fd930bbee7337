"""Builders of the relational star tables (DataFrames in, DataFrame out) and their queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import calendar_parts, epoch_ms_to_timestamp, to_float32
from cadence.operators.dedup import keep_first, keep_last
from cadence.operators.joins import join_songs_artists, lookup_song_ids
from cadence.operators.keys import dense_key, first_row_per_file
from cadence.operators.select import filter_plays
from cadence.session import configure
from cadence.sources import tables

ARRIVAL = ("src_file", "src_line")
SONGPLAY_COLUMNS = (
    "songplay_id", "start_time", "user_id", "level", "song_id",
    "artist_id", "session_id", "location", "user_agent",
)


def build_songs(catalog: DataFrame) -> DataFrame:
    """First record of each catalog file, then the first row per ``song_id`` in arrival order."""
    firsts = first_row_per_file(catalog.select(*ARRIVAL, "song_id", "title", "artist_id", "year", "duration"))
    rows = firsts.where(F.col("song_id").isNotNull())
    picked = keep_first(rows, ["song_id"], ARRIVAL)
    return picked.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
        to_float32("duration").alias("duration"),
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """First record of each catalog file, then the first row per ``artist_id`` in arrival order."""
    firsts = first_row_per_file(
        catalog.select(*ARRIVAL, "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
    )
    rows = firsts.where(F.col("artist_id").isNotNull())
    picked = keep_first(rows, ["artist_id"], ARRIVAL)
    return picked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        to_float32("artist_latitude").alias("latitude"),
        to_float32("artist_longitude").alias("longitude"),
    )


def plays_of(log: DataFrame) -> DataFrame:
    """Song plays of the log with a known event time."""
    return filter_plays(log).where(F.col("ts").isNotNull())


def build_time(log: DataFrame) -> DataFrame:
    """One row per distinct play timestamp (milliseconds kept) with calendar parts, Monday = 0."""
    starts = plays_of(log).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return starts.select("start_time", *calendar_parts("start_time", weekday="monday0"))


def build_users(log: DataFrame) -> DataFrame:
    """One row per numeric user id: names and gender from the first play, level from the last."""
    plays = filter_plays(log).where(F.col("userId").rlike(r"^[0-9]+$"))
    rows = plays.select(
        *ARRIVAL,
        F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    first = keep_first(rows.drop("level"), ["user_id"], ARRIVAL)
    last = keep_last(rows.select(*ARRIVAL, "user_id", "level"), ["user_id"], ARRIVAL)
    return first.join(last.drop(*ARRIVAL), "user_id").select(
        "user_id", "first_name", "last_name", "gender", "level"
    )


def match_plays(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays with their resolved song and artist ids (NULL when nothing matches); never multiplies rows.

    A candidate is a song joined to its artist; it matches a play on title,
    artist name and duration compared as 32-bit floats, and the lowest song id
    wins among several matches.
    """
    candidates = join_songs_artists(songs, artists.select("artist_id", "name")).select(
        "title", "name", "duration", "song_id", "artist_id"
    )
    return lookup_song_ids(plays.withColumn("__length", to_float32("length")), candidates).drop("__length")


def timed_plays(log: DataFrame) -> DataFrame:
    """Plays with their start time, the arrival columns for ordering and what the fact needs."""
    plays = plays_of(log).select(
        *ARRIVAL, "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length"
    )
    return plays.withColumn("start_time", epoch_ms_to_timestamp("ts"))


def resolve_songplays(numbered: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows of plays that have their ``songplay_id``, with the ids of their song and artist."""
    return match_plays(numbered, songs, artists).select(
        "songplay_id",
        "start_time",
        F.col("userId").try_cast("int").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def build_songplays(log: DataFrame, songs: DataFrame, artists: DataFrame, start=0) -> DataFrame:
    """Every play once, keyed densely from ``start`` in order of start_time, src_file, src_line.

    Matching songs neither adds nor drops plays, so the keys are given before that join.
    """
    numbered = dense_key(timed_plays(log), ["start_time", *ARRIVAL], name="songplay_id", start=start)
    return resolve_songplays(numbered, songs, artists)


# Queries over an input folder -------------------------------------------------


def relational_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension of the relational schema."""
    configure(spark)
    return build_songs(tables.song_catalog(spark, root))


def relational_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension of the relational schema."""
    configure(spark)
    return build_artists(tables.song_catalog(spark, root))


def relational_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the relational schema (weeks start Monday)."""
    configure(spark)
    return build_time(tables.listen_log(spark, root))


def relational_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension of the relational schema."""
    configure(spark)
    return build_users(tables.listen_log(spark, root))


def relational_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of the relational schema: every play once, with resolved song ids."""
    configure(spark)
    catalog = tables.song_catalog(spark, root)
    return build_songplays(tables.listen_log(spark, root), build_songs(catalog), build_artists(catalog))


def star_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows by songplay_id, as shown after each load; only these are numbered and matched."""
    configure(spark)
    catalog = tables.song_catalog(spark, root)
    order = ["start_time", *ARRIVAL]
    first = timed_plays(tables.listen_log(spark, root)).orderBy(*order).limit(n)
    numbered = first.withColumn("songplay_id", F.row_number().over(Window.orderBy(*order)).cast("bigint") - 1)
    return resolve_songplays(numbered, build_songs(catalog), build_artists(catalog)).orderBy("songplay_id")
