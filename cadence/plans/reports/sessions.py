"""What happens within listening sessions: songs cut short, songs heard together, plays running at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_date
from cadence.operators.keys import dense_key
from cadence.operators.ordered import previous_in_order
from cadence.operators.select import PLAY_PAGE, filter_plays
from cadence.session import configure
from cadence.sinks.files import write_new
from cadence.sources import tables
from cadence.sources.files import LOG_FIELDS

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def once_per_event(log: DataFrame) -> DataFrame:
    """Rows equal in every logged field once, so lines delivered twice and replays don't count again."""
    return log.select(*[name for name, _ in LOG_FIELDS]).distinct()


def next_times(events: DataFrame) -> DataFrame:
    """`sessionId`, `ts` and `next_ts`, the session's next strictly later time, for each distinct time of a session.

    Times are looked up in falling order from a range-partitioned scan, so a very long session spreads over many tasks.
    """
    times = events.select("sessionId", (-F.col("ts")).alias("__back")).distinct()
    later = previous_in_order(times, ["sessionId"], ["__back"], "__back", name="__later")
    return later.select("sessionId", (-F.col("__back")).alias("ts"), (-F.col("__later")).alias("next_ts"))


# Songs cut short --------------------------------------------------------------------


def build_skipped_songs(log: DataFrame) -> DataFrame:
    """Per song and artist: its plays, and those whose session moved on before the song's length had passed."""
    events = once_per_event(log.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull()))
    timed = (F.col("page") == F.lit(PLAY_PAGE)) & F.col("length").isNotNull() & ~F.isnan("length")
    plays = events.where(timed).select("sessionId", "ts", "song", "artist", "length")
    after = plays.join(next_times(events), ["sessionId", "ts"], "left")
    cut = F.col("next_ts") - F.col("ts") < F.col("length") * 1000
    counts = after.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), F.count_if(cut).alias("skipped"))
    return counts.where(F.col("skipped") > 0)


def skipped_songs(spark: SparkSession, root: str) -> DataFrame:
    """Which songs listeners cut short, counted per song and artist."""
    configure(spark)
    return build_skipped_songs(tables.listen_log(spark, root))


# Songs heard together ---------------------------------------------------------------


def _first_k(rows: DataFrame, group: str, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each group; tasks send at most ``k`` rows of a group through the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int")
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _long_session_companions(members: DataFrame, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What very long sessions add, without pairing all their songs.

    Songs heard in the same long sessions are alike there: each of them shares as many of these sessions with any other
    song.  So such songs form one class, named by its first song, and only classes are paired.  Returns each song's class,
    the number of long sessions that two classes share, and per class the ``k + 1`` best companions (one of them may be the
    song itself).
    """
    heard = members.groupBy("id").agg(F.sort_array(F.collect_set("sessionId")).alias("sessions"))
    classes = heard.groupBy("sessions").agg(F.min("id").alias("class"))
    of_song = heard.join(classes, "sessions").select("id", "class")
    places = classes.select("class", F.explode("sessions").alias("sessionId"))
    others = places.select(F.col("class").alias("other_class"), "sessionId")
    shared = places.join(others, "sessionId").groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("shared"))
    firsts = _first_k(of_song, "class", k + 1, F.col("id")).select(F.col("class").alias("other_class"), F.col("id").alias("other"))
    best = _first_k(shared.join(firsts, "other_class"), "class", k + 1, F.desc("shared"), F.col("other"))
    return of_song, shared, best.select("class", "other")


def build_songs_heard_together(log: DataFrame, k: int = 10, paired_songs: int = 500) -> DataFrame:
    """Per song, the ``k`` songs that share most sessions with it; ties go to the first name.

    Songs get numbers in the order of their names, so counting and ranking move only numbers.  Sessions of up to
    ``paired_songs`` songs pair them all, each pair counted once for both of its songs; longer ones are counted as
    :func:`_long_session_companions` describes.
    """
    plays = filter_plays(log).where("sessionId is not null and song is not null and artist is not null")
    songs = dense_key(plays.select("song", "artist").distinct(), ["song", "artist"], name="id")
    members = write_new(plays.join(songs, ["song", "artist"]).select("sessionId", "id").distinct(), "heard_together")
    sizes = members.groupBy("sessionId").agg(F.count(F.lit(1)).alias("songs"))
    long_sessions = sizes.where(F.col("songs") > paired_songs)
    any_long = not long_sessions.isEmpty()
    short = members.join(long_sessions, "sessionId", "left_anti") if any_long else members
    others = short.select("sessionId", F.col("id").alias("other"))
    pairs = short.join(others, "sessionId").where("id < other")
    once = pairs.groupBy("id", "other").agg(F.count(F.lit(1)).alias("sessions"))
    both = F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other")))
    counts = once.select(F.inline(both), "sessions")
    if any_long:
        of_song, shared, best = _long_session_companions(members.join(long_sessions, "sessionId", "left_semi"), k)
        more = of_song.join(best, "class").select("id", "other", F.lit(0).cast("long").alias("sessions"))
        counts = counts.unionByName(more.where("id != other")).groupBy("id", "other").agg(F.sum("sessions").alias("sessions"))
        counts = counts.join(of_song, "id", "left").join(of_song.toDF("other", "other_class"), "other", "left")
        counts = counts.join(shared, ["class", "other_class"], "left").select(
            "id", "other", (F.col("sessions") + F.coalesce("shared", F.lit(0))).alias("sessions")
        )
    ranked = _first_k(counts, "id", k, F.desc("sessions"), F.col("other"))
    named = ranked.join(songs, "id").join(songs.toDF("other_song", "other_artist", "other"), "other")
    return named.select("song", "artist", "rank", "other_song", "other_artist", "sessions")


def songs_heard_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every song, the ``k`` songs most often played in the same session."""
    configure(spark)
    return build_songs_heard_together(tables.listen_log(spark, root), k)


# Plays at the same moment -----------------------------------------------------------


def build_peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Per UTC day on which a play starts: the most plays that run at one moment, and the first such moment.

    Starts and ends are added up per millisecond.  Each hour counts on from the total of all hours before it, a table with
    one row per hour, so no task sees more than an hour's milliseconds.
    """
    finite = F.col("ts").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf"))
    plays = once_per_event(filter_plays(log).where(finite))
    following = next_times(plays.where("sessionId is not null"))
    by_length = F.col("ts") + (F.ceil("length") * 1000).cast("long")
    spans = plays.join(following, ["sessionId", "ts"], "left").select("ts", F.least(by_length, "next_ts").alias("end"))
    steps = spans.select(F.explode(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("begun")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("begun")),
        # Midnight is a moment of the day as well, with the plays of the day before.
        F.struct((F.col("ts") - F.pmod("ts", F.lit(DAY_MS))).alias("at"), F.lit(0).alias("step"), F.lit(0).alias("begun")),
    )).alias("s")).groupBy("s.at").agg(F.sum("s.step").alias("step"), F.sum("s.begun").alias("begun"))
    steps = steps.withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("hour").agg(F.sum("step").alias("total"))
    hours = hours.select("hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("running_before"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.withColumn("within", F.sum("step").over(within)).join(hours, "hour")
    running = running.withColumn("running", F.col("within") + F.col("running_before"))
    top = F.max(F.struct("running", (-F.col("at")).alias("back")))
    days = running.groupBy(epoch_ms_to_date("at").alias("day")).agg(top.alias("top"), F.sum("begun").alias("begun"))
    return days.where("begun > 0").select(
        "day", F.col("top.running").cast("long").alias("peak_plays"), F.timestamp_millis(-F.col("top.back")).alias("peak_at")
    )


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """For each day, how many songs were playing at the same moment at most, and when."""
    configure(spark)
    return build_peak_concurrent_plays(tables.listen_log(spark, root))
