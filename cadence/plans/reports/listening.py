"""Listening reports: top songs and artists, volume by hour, day and weekday, sessions and listeners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_date, epoch_ms_to_timestamp, weekday_monday0
from cadence.operators.ordered import previous_in_order
from cadence.operators.select import PLAY_PAGE, filter_plays
from cadence.plans.relational.builders import build_artists, build_songs, match_plays, plays_of
from cadence.session import configure
from cadence.sources import tables

POSITION = ("src_file", "src_line")


def once_per_position(log: DataFrame, *cols: str) -> DataFrame:
    """The named columns of each log position once (a line delivered twice counts once)."""
    return log.select(*POSITION, *cols).distinct()


def _non_empty_user(c: str = "userId"):
    return F.when(F.col(c) != F.lit(""), F.col(c))


# Star-schema rankings ----------------------------------------------------------


def _catalog_plays(spark: SparkSession, root: str, **by: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plays per catalog song, its artist and the values ``by``; then the songs and artists.

    Plays are counted per logged title, artist and length first, so the search for
    their song sees each of these once, however popular it is.
    """
    configure(spark)
    catalog = tables.song_catalog(spark, root)
    songs, artists = build_songs(catalog), build_artists(catalog)
    logged = ("song", "artist", "length")
    plays = plays_of(tables.listen_log(spark, root)).select(*logged, *[c.alias(name) for name, c in by.items()])
    counts = plays.groupBy(*logged, *by).agg(F.count(F.lit(1)).alias("plays"))
    matched = match_plays(counts, songs, artists).where(F.col("song_id").isNotNull())
    return matched.groupBy("song_id", "artist_id", *by).agg(F.sum("plays").alias("plays")), songs, artists


def build_top_songs(counts: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of ``counts`` (``song_id``, ``artist_id``, ``plays``) with title and artist name."""
    named = counts.join(songs.select("song_id", "title"), "song_id", "left").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    return named.select("song_id", "title", "artist_name", "plays").orderBy(
        F.col("plays").desc(), F.col("song_id").asc()
    ).limit(k)


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Which songs do users play most: the ``k`` most played catalog songs."""
    return build_top_songs(*_catalog_plays(spark, root), k)


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played artists with play and distinct listener counts."""
    plays, _, artists = _catalog_plays(spark, root, user_id=F.col("userId").try_cast("int"))
    counts = plays.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    return (
        counts.join(artists.select("artist_id", "name"), "artist_id", "left")
        .select("artist_id", "name", "plays", "listeners")
        .orderBy(F.col("plays").desc(), F.col("artist_id").asc())
        .limit(k)
    )


def top_songs_per_level(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most played songs within each subscription level.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per level.
    """
    plays, songs, _ = _catalog_plays(spark, root, level=F.col("level"))
    counts = plays.where(F.col("level").isNotNull())
    w = Window.partitionBy("level").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(songs.select("song_id", "title"), "song_id", "left").select(
        "level", "rank", "song_id", "title", "plays"
    )


# Volume reports -------------------------------------------------------------------


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct listeners and paid-tier plays per UTC clock hour."""
    configure(spark)
    log = filter_plays(tables.listen_log(spark, root)).where(F.col("ts").isNotNull())
    plays = once_per_position(log, "ts", "userId", "level")
    return plays.groupBy(F.date_trunc("hour", epoch_ms_to_timestamp("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(_non_empty_user()).alias("listeners"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"),
    )


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Events, active users and listening users per UTC day."""
    configure(spark)
    log = tables.listen_log(spark, root).where(F.col("ts").isNotNull())
    rows = once_per_position(log, "ts", "userId", "page")
    listening = F.when(F.col("page") == F.lit(PLAY_PAGE), _non_empty_user())
    return rows.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_non_empty_user()).alias("active_users"),
        F.count_distinct(listening).alias("listening_users"),
    )


def plays_by_weekday_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per weekday (Monday 0) and subscription level."""
    configure(spark)
    log = filter_plays(tables.listen_log(spark, root)).where(F.col("ts").isNotNull())
    plays = once_per_position(log, "ts", "level")
    return plays.groupBy(
        weekday_monday0(epoch_ms_to_timestamp("ts")).cast("int").alias("weekday"), "level"
    ).agg(F.count(F.lit(1)).alias("plays"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: user, first and last event, events, plays and seconds listened."""
    configure(spark)
    log = tables.listen_log(spark, root).where(F.col("sessionId").isNotNull())
    rows = once_per_position(log, "sessionId", "userId", "ts", "page", "length")
    is_play = F.col("page") == F.lit(PLAY_PAGE)
    agg = rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(_non_empty_user()).alias("user_id"),
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.sum(F.when(is_play, F.col("length"))).alias("__seconds"),
    )
    return agg.select(
        F.col("session_id").cast("int").alias("session_id"),
        "user_id",
        epoch_ms_to_timestamp("__first").alias("first_event"),
        epoch_ms_to_timestamp("__last").alias("last_event"),
        "events",
        "plays",
        F.coalesce(F.col("__seconds"), F.lit(0.0)).cast("double").alias("listened_seconds"),
    )


def user_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: plays, distinct songs, seconds listened, first and last play."""
    configure(spark)
    log = filter_plays(tables.listen_log(spark, root)).where(F.col("userId") != F.lit(""))
    plays = once_per_position(log, "userId", "song", "artist", "length", "ts")
    agg = plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct("song", "artist")).alias("distinct_songs"),
        F.sum("length").cast("double").alias("listened_seconds"),
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
    )
    return agg.select(
        "user_id", "plays", "distinct_songs", "listened_seconds",
        epoch_ms_to_timestamp("__first").alias("first_play"),
        epoch_ms_to_timestamp("__last").alias("last_play"),
    )


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each event whose level differs from the same user's previous event (by ts, file, line)."""
    configure(spark)
    log = tables.listen_log(spark, root).where(
        (F.col("userId") != F.lit("")) & F.col("ts").isNotNull() & F.col("level").isNotNull()
    )
    events = once_per_position(log, "userId", "ts", "level")
    with_prev = previous_in_order(events, ["userId"], ["ts", *POSITION], "level", name="from_level")
    return with_prev.where(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("level"))).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        "from_level",
        F.col("level").alias("to_level"),
    )


# Approximate reports ----------------------------------------------------------------


def approx_daily_listeners(spark: SparkSession, root: str, bits: int = 14) -> DataFrame:
    """Approximate distinct listeners per UTC day (HyperLogLog sketches of ``2**bits`` buckets).

    Small sketches list their values, so days with few listeners are counted almost exactly.
    """
    configure(spark)
    plays = filter_plays(tables.listen_log(spark, root)).where(
        F.col("ts").isNotNull() & (F.col("userId") != F.lit(""))
    )
    return plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(bits))).alias("approx_listeners")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_session_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of seconds listened per (session, level), per level."""
    configure(spark)
    log = filter_plays(tables.listen_log(spark, root)).where(F.col("sessionId").isNotNull())
    plays = once_per_position(log, "sessionId", "level", "length")
    per_session = plays.groupBy("sessionId", "level").agg(F.sum("length").alias("listened"))
    qs = per_session.groupBy("level").agg(
        F.percentile_approx("listened", list(QUANTILES), accuracy).alias("__values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("__values").alias("seconds"))
    return qs.select("level", F.inline(pairs)).select(
        "level", F.col("q").cast("double").alias("q"), F.col("seconds").cast("double").alias("seconds")
    )


def listener_retention(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per cohort day (UTC day of a listener's first play): listeners, and how many play again within ``days`` days.

    Each listener's play days are reduced to distinct (user, day) pairs first,
    so a heavy listener is one row per active day; the first day per user is a
    partial aggregation, and the two meet in one join on the user.
    """
    configure(spark)
    plays = filter_plays(tables.listen_log(spark, root)).where(
        F.col("ts").isNotNull() & (F.col("userId") != F.lit(""))
    )
    active = plays.select("userId", epoch_ms_to_date("ts").alias("day")).distinct()
    first = active.groupBy("userId").agg(F.min("day").alias("cohort_day"))
    later = active.join(first, "userId").where(
        (F.col("day") > F.col("cohort_day")) & (F.col("day") <= F.date_add("cohort_day", days))
    )
    returned = later.select("userId").distinct().withColumn("__back", F.lit(1))
    cohorts = first.join(returned, "userId", "left")
    return cohorts.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count("__back").alias("retained"),
    ).withColumn("retention", (F.col("retained") / F.col("listeners")).cast("double"))


def session_gaps(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Per listener: events, logged session ids, and sessions inferred from inactivity gaps.

    A new inferred session starts at a listener's first event and after every
    gap of more than ``gap_minutes`` between consecutive events (by time, then
    log position).  Comparing the counts shows how well the logged session ids
    follow the listening.  Each line delivered twice counts once; previous
    events come from a range-partitioned scan, so a heavy listener is spread
    over many tasks.
    """
    configure(spark)
    log = tables.listen_log(spark, root).where((F.col("userId") != F.lit("")) & F.col("ts").isNotNull())
    events = once_per_position(log, "userId", "ts", "sessionId")
    with_prev = previous_in_order(events, ["userId"], ["ts", *POSITION], "ts", name="__prev_ts")
    starts = F.col("__prev_ts").isNull() | (F.col("ts") - F.col("__prev_ts") > F.lit(gap_minutes * 60 * 1000))
    return with_prev.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sessionId").alias("logged_sessions"),
        F.count_if(starts).alias("inferred_sessions"),
    )


def top_songs_per_day(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most played catalog songs of each UTC day (plays resolved as in the relational fact).

    Plays are counted per (day, song) first; ``row_number() <= k`` per day then
    lets Spark keep at most ``k`` rows per day in each task before the shuffle.
    """
    counts, songs, _ = _catalog_plays(spark, root, day=epoch_ms_to_date("ts"))
    w =Window.partitionBy("day").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(songs.select("song_id", "title"), "song_id", "left").select(
        "day", "rank", "song_id", "title", "plays"
    )
