"""Builders of the consolidated event rows and the three lookup tables, and the lookups themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse_float_strict, parse_int_strict
from cadence.operators.dedup import keep_last
from cadence.operators.select import filter_non_empty
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.tables import default_buckets, write_clustered
from cadence.sources import tables

ARRIVAL = ("src_file", "src_line")
EVENT_COLUMNS = (
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
)


def build_events(raw: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Rows that name an artist (not exactly ``''``), eleven text columns; repeats stay repeated."""
    cols = (*ARRIVAL, *EVENT_COLUMNS) if keep_arrival else EVENT_COLUMNS
    return filter_non_empty(raw, "artist").select(*cols)


def build_song_library(events: DataFrame) -> DataFrame:
    """One row per (session_id, item_in_session): the last in arrival order wins."""
    rows = events.where((F.col("sessionId") != "") & (F.col("itemInSession") != "")).select(
        *ARRIVAL,
        parse_int_strict("sessionId", "sessionId").alias("session_id"),
        parse_int_strict("itemInSession", "itemInSession").alias("item_in_session"),
        "artist",
        "song",
        parse_float_strict("length", "length").alias("length"),
    )
    return keep_last(rows, ["session_id", "item_in_session"], ARRIVAL).select(
        "session_id", "item_in_session", "artist", "song", "length"
    )


def build_artist_library(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, item_in_session): the last in arrival order wins."""
    rows = events.where(
        (F.col("userId") != "") & (F.col("sessionId") != "") & (F.col("itemInSession") != "")
    ).select(
        *ARRIVAL,
        parse_int_strict("userId", "userId").alias("user_id"),
        parse_int_strict("sessionId", "sessionId").alias("session_id"),
        parse_int_strict("itemInSession", "itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return keep_last(rows, ["user_id", "session_id", "item_in_session"], ARRIVAL).select(
        "user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name"
    )


def build_user_library(events: DataFrame) -> DataFrame:
    """One row per (song, user_id), exact title; the last row in arrival order gives the names."""
    rows = events.where(F.col("userId") != "").select(
        *ARRIVAL,
        "song",
        parse_int_strict("userId", "userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return keep_last(rows, ["song", "user_id"], ARRIVAL).select("song", "user_id", "first_name", "last_name")


def song_at_session_item(song_library: DataFrame, session_id, item_in_session) -> DataFrame:
    """Artist, title and length at one position of one session: zero or one row."""
    return song_library.where(
        (F.col("session_id") == F.lit(session_id).cast("int"))
        & (F.col("item_in_session") == F.lit(item_in_session).cast("int"))
    ).select("artist", "song", "length")


def session_playlist(artist_library: DataFrame, user_id, session_id) -> DataFrame:
    """The songs of one user's session in item order, with the user's name."""
    return artist_library.where(
        (F.col("user_id") == F.lit(user_id).cast("int")) & (F.col("session_id") == F.lit(session_id).cast("int"))
    ).select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


def song_listeners(user_library: DataFrame, title) -> DataFrame:
    """Every user who played a title (exact match), by user id."""
    return user_library.where(F.col("song") == F.lit(title).cast("string")).select(
        "user_id", "first_name", "last_name"
    ).orderBy("user_id")


def read_lookup_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored lookup table, read so that a filter on its bucket column scans only that key's bucket.

    Spark otherwise drops bucketed reads for queries with no join or
    aggregation to benefit, which would turn a point lookup into a full scan;
    this turns that choice off for the session.
    """
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return spark.table(name)


# Queries over an input folder -------------------------------------------------


def _events(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return build_events(tables.event_csv(spark, root), keep_arrival=True)


def lookup_events(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated event rows: every CSV row naming an artist (not exactly empty), eleven text columns."""
    configure(spark)
    return build_events(tables.event_csv(spark, root))


# Each lookup table: its bucket columns (the partition key) and sort columns (the full primary key).
LOOKUP_LAYOUT = {
    "song_library": (("session_id",), ("session_id", "item_in_session")),
    "artist_library": (("user_id",), ("user_id", "session_id", "item_in_session")),
    "user_library": (("song",), ("song", "user_id")),
}


def store_library(rows: DataFrame, name: str, output: str, namespace: str) -> str:
    """Replace a lookup table, stored by its key under ``output``; returns its name."""
    spark, (bucket_by, sort_by) = rows.sparkSession, LOOKUP_LAYOUT[name]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{output}/db'")
    table = f"`{namespace}`.`{name}`"
    write_clustered(rows, table, f"{output}/{name}", bucket_by, sort_by, default_buckets(spark))
    return table


def _stored_library(spark: SparkSession, root: str, rows: DataFrame, name: str) -> DataFrame:
    output = fresh_dir(spark, "lookup", input_tag(root))
    return spark.table(store_library(rows, name, output, f"cadence_lookup_{input_tag(output)}"))


def lookup_song_library(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the song library: one row per (session_id, item_in_session), the last row winning."""
    return _stored_library(spark, root, build_song_library(_events(spark, root)), "song_library")


def lookup_artist_library(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the artist library: one row per (user_id, session_id, item_in_session), the last row winning."""
    return _stored_library(spark, root, build_artist_library(_events(spark, root)), "artist_library")


def lookup_user_library(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the user library: one row per (exact song title, user_id); the last row gives the names."""
    return _stored_library(spark, root, build_user_library(_events(spark, root)), "user_library")


def _first_key(df: DataFrame, cols: list[str]):
    row = df.select(*cols).orderBy(*cols).first()
    return None if row is None else tuple(row)


def song_at_session_item_lookup(
    spark: SparkSession, root: str, session_id: int | None = None, item_in_session: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Point lookup on the song library.  Without any key, looks up item 4 of the lowest session id
    that has one (a demonstration key read from the data); half a key matches nothing.  ``table`` names a stored
    song library to read instead of building one from the events."""
    library = read_lookup_table(spark, table) if table else build_song_library(_events(spark, root))
    if session_id is None and item_in_session is None:
        key = _first_key(library.where(F.col("item_in_session") == 4), ["session_id", "item_in_session"])
        session_id, item_in_session = key if key else (None, None)
    return song_at_session_item(library, session_id, item_in_session)


def session_playlist_lookup(
    spark: SparkSession, root: str, user_id: int | None = None, session_id: int | None = None, table: str | None = None
) -> DataFrame:
    """Session playlist lookup.  Without any key, uses the lowest (user_id, session_id) present; half a key
    matches nothing.  ``table`` names a stored artist library to read."""
    library = read_lookup_table(spark, table) if table else build_artist_library(_events(spark, root))
    if user_id is None and session_id is None:
        key = _first_key(library, ["user_id", "session_id"])
        user_id, session_id = key if key else (None, None)
    return session_playlist(library, user_id, session_id)


def song_listeners_lookup(spark: SparkSession, root: str, title: str | None = None, table: str | None = None) -> DataFrame:
    """Listeners of a title.  Without a title, uses the most widely heard one (ties: lowest title).
    ``table`` names a stored user library to read."""
    library = read_lookup_table(spark, table) if table else build_user_library(_events(spark, root))
    if title is None:
        row = (
            library.where(F.col("song") != "")
            .groupBy("song").count()
            .orderBy(F.col("count").desc(), F.col("song").asc())
            .select("song").first()
        )
        title = row[0] if row else None
    return song_listeners(library, title)
