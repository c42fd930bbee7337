"""Validation reports over the raw inputs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_date
from cadence.operators.quality import count_nulls, count_rows
from cadence.operators.select import filter_plays
from cadence.session import configure
from cadence.sources import tables

WIRE_FIELDS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
)
POSITION = ("src_file", "src_line")
FILE_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def file_day(path_col: str = "src_file"):
    """The ``yyyy-MM-dd`` date in a log file's name."""
    return F.to_date(F.regexp_extract(F.col(path_col), FILE_DAY_PATTERN, 1), "yyyy-MM-dd")


def input_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw input, repeated, empty and malformed rows included."""
    configure(spark)
    names = (tables.SONG_CATALOG, tables.LISTEN_LOG, tables.LOG_LINES, tables.EVENT_CSV)
    return count_rows({name: tables.read_table(spark, root, name) for name in names})


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column of the activity log, in one pass."""
    configure(spark)
    return count_nulls(tables.listen_log(spark, root))


def replayed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events recorded at more than one log position with identical content."""
    configure(spark)
    log = tables.listen_log(spark, root).select(*WIRE_FIELDS, *POSITION)
    # Equal events have equal hashes, so only events whose hash stands at several positions are compared in full.
    place = log.select(F.xxhash64(*WIRE_FIELDS).alias("event"), F.struct(*POSITION).alias("place"))
    several = place.groupBy("event").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    log = log.join(several, F.xxhash64(*[log[c] for c in WIRE_FIELDS]) == several["event"], "left_semi").distinct()
    groups = log.groupBy(*WIRE_FIELDS).agg(F.count(F.lit(1)).alias("positions")).where(F.col("positions") > 1)
    return groups.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "ts",
        F.col("userId").alias("user_id"),
        "page",
        "positions",
    )


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows filed under a later day than their own UTC event day."""
    configure(spark)
    log = tables.listen_log(spark, root).where(F.col("ts").isNotNull())
    rows = log.select(
        *POSITION, epoch_ms_to_date("ts").alias("event_day"), file_day("src_file").alias("file_day")
    ).distinct()
    return rows.where(F.col("event_day") < F.col("file_day")).select(
        *POSITION, "event_day", "file_day", F.datediff("file_day", "event_day").cast("int").alias("days_late")
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log positions that hold more than one row, and whether those copies are identical."""
    configure(spark)
    log = tables.listen_log(spark, root)
    everything = F.struct(*[F.col(c) for c in log.columns])
    # Lines delivered once are the most by far; only the others are compared in full.
    again = log.groupBy(*POSITION).count().where("count > 1").toDF("file", "line", "count")
    same = log["src_file"].eqNullSafe(again["file"]) & log["src_line"].eqNullSafe(again["line"])
    return (
        log.join(again, same, "left_semi")
        .groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(everything).alias("__variants"))
        .where(F.col("copies") > 1)
        .select(*POSITION, "copies", (F.col("__variants") == 1).alias("identical"))
    )


def catalog_fanout(spark: SparkSession, root: str) -> DataFrame:
    """(title, artist) pairs with several catalog records, with the plays they would multiply.

    Plays are counted per (song, artist) before the join, so the join input is
    one row per pair however skewed the listening is.
    """
    configure(spark)
    catalog = tables.song_catalog(spark, root).where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    groups = catalog.groupBy("title", "artist_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("song_id").alias("song_ids")
    ).where(F.col("records") > 1)
    plays = (
        filter_plays(tables.listen_log(spark, root))
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy(F.col("song").alias("title"), F.col("artist").alias("artist_name"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return groups.join(plays, ["title", "artist_name"], "left").select(
        "title", "artist_name", "records", "song_ids", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays")
    )


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Song and artist names of plays that match no catalog record, with play and listener counts.

    Plays are first reduced to one row per (song, artist, user) with a count,
    then anti-joined to the catalog's distinct (title, artist) pairs.
    """
    configure(spark)
    plays = filter_plays(tables.listen_log(spark, root))
    per_user = plays.groupBy("song", "artist", "userId").agg(F.count(F.lit(1)).alias("__n"))
    known = tables.song_catalog(spark, root).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist")
    ).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).distinct()
    cond = (per_user["song"] == known["song"]) & (per_user["artist"] == known["artist"])
    missing = per_user.join(known, cond, "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.sum("__n").cast("bigint").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners"),
    )


def glob_to_regex(pattern: str) -> str:
    """A file-name glob (``*``, ``?``, ``[...]``) as an anchored regular expression on one path segment."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def build_file_manifest(listing: DataFrame, root: str, pattern: str) -> DataFrame:
    """Files under ``root`` (any depth) whose last path segment matches ``pattern``."""
    prefix = root.rstrip("/") + "/"
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return listing.where(F.col("path").startswith(prefix) & name.rlike(glob_to_regex(pattern))).select(
        "path", "bytes", "modified_at"
    )


def file_manifest(spark: SparkSession, root: str, prefix: str = "log_data", pattern: str = "*.json") -> DataFrame:
    """Input files under a folder prefix matching a name pattern, with sizes and times."""
    configure(spark)
    return build_file_manifest(tables.file_listing(spark, root), prefix, pattern)


def file_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per log-file day: files, files more than a day late, and the largest lag in hours."""
    configure(spark)
    listing = tables.file_listing(spark, root)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    files = listing.where(
        F.col("path").startswith("log_data/") & name.rlike(r"^\d{4}-\d{2}-\d{2}-events.*\.json$")
    ).select(
        F.to_date(F.substring(name, 1, 10), "yyyy-MM-dd").alias("file_day"),
        F.col("modified_at").cast("timestamp").alias("modified_at"),
    )
    day_end = F.date_add("file_day", 1).cast("timestamp")
    lag_hours = (F.unix_micros("modified_at") - F.unix_micros(day_end)) / F.lit(3600.0 * 1e6)
    return files.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(lag_hours > 24).alias("late_files"),
        F.max(lag_hours).cast("double").alias("max_lag_hours"),
    )


def length_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """(song, artist) pairs found in the catalog whose plays' lengths match none of the pair's durations.

    These plays resolve to no song id in the relational fact (which compares
    32-bit durations) although title and artist are known - the common cause of
    gaps that are not missing songs.  Per pair: ``plays`` with a catalog title
    and artist, ``mismatched_plays`` among them whose 32-bit length equals no
    catalog duration of the pair, ``distinct_lengths`` of those, and
    ``catalog_durations`` of the pair.  Plays are counted per (song, artist,
    length) before any join, so a popular song is one row per distinct length.
    """
    configure(spark)
    plays = (
        filter_plays(tables.listen_log(spark, root))
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist", F.col("length").cast("float").alias("len"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    durations = (
        tables.song_catalog(spark, root)
        .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                F.col("duration").cast("float").alias("len"))
        .distinct()
    )
    pairs = durations.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("catalog_durations"))
    known = plays.join(pairs, ["song", "artist"], "inner")
    exact = durations.withColumn("__hit", F.lit(True))
    marked = known.join(exact, ["song", "artist", "len"], "left")
    miss = F.col("__hit").isNull()
    return (
        marked.groupBy("song", "artist")
        .agg(
            F.sum("n").cast("bigint").alias("plays"),
            F.sum(F.when(miss, F.col("n")).otherwise(0)).cast("bigint").alias("mismatched_plays"),
            F.count_distinct(F.when(miss, F.col("len"))).alias("distinct_lengths"),
            F.first("catalog_durations").cast("bigint").alias("catalog_durations"),
        )
        .where(F.col("mismatched_plays") > 0)
    )


def _alike(name: str) -> Column:
    """A name without blanks at its ends and in lower case; NULL if nothing is left.

    The two small forms of the Greek sigma share a capital, so they count as one letter.
    """
    bare = F.lower(F.btrim(F.col(name), F.lit(" \t\n\r\f\x0b")))
    return F.when(bare != "", F.translate(bare, "ς", "σ"))


def build_song_match_suggestions(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog names that differ from an unmatched ``song`` and ``artist`` only in case or in blanks at their ends."""
    keys = [_alike("song").alias("__song"), _alike("artist").alias("__artist")]
    wanted = unmatched.select("song", "artist", "plays", *keys)
    names = catalog.select("title", "artist_name").distinct()
    names = names.select("*", _alike("title").alias("__song"), _alike("artist_name").alias("__artist"))
    return wanted.join(names, ["__song", "__artist"]).select("song", "artist", "title", "artist_name", "plays")


def song_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For plays that match no catalog song, the catalog songs that only case or surrounding blanks keep apart."""
    return build_song_match_suggestions(unmatched_plays(spark, root), tables.song_catalog(spark, root))
