"""Equi-joins between plays and the catalog.  Matches are exact and case-sensitive; NULL never matches.

The optimizer picks the algorithm: a side is broadcast only when its measured
size is under the broadcast threshold; otherwise both sides shuffle on the keys
and adaptive execution splits skewed partitions (a popular song is a hot key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_songs_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's row (inner join on ``artist_id``)."""
    return songs.join(artists, "artist_id")


def lookup_song_ids(plays: DataFrame, candidates: DataFrame, length: str = "__length") -> DataFrame:
    """Plays with at most one (song_id, artist_id) each: the lowest song id among candidates that share the
    play's title, artist name and duration (``candidates``: title, name, duration, song_id, artist_id).

    Candidates are reduced to one row per (title, name, duration) before the
    join, so a play can never be multiplied; unmatched plays keep NULL ids.
    """
    best = candidates.groupBy("title", "name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("__m")
    ).select(
        F.col("title").alias("__title"),
        F.col("name").alias("__name"),
        F.col("duration").alias("__duration"),
        F.col("__m.song_id").alias("song_id"),
        F.col("__m.artist_id").alias("artist_id"),
    )
    cond = (plays["song"] == best["__title"]) & (plays["artist"] == best["__name"]) & (
        plays[length] == best["__duration"]
    )
    return plays.join(best, cond, "left").drop("__title", "__name", "__duration")


def join_title_artist(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events inner-joined to every catalog record with ``song = title`` and ``artist = artist_name``."""
    cond = (events["song"] == catalog["title"]) & (events["artist"] == catalog["artist_name"])
    return events.join(catalog, cond, "inner")


def left_join_title_artist_length(plays: DataFrame, catalog: DataFrame, length: str, duration: str) -> DataFrame:
    """Plays left-joined to every catalog record with equal title, artist name and length/duration."""
    cond = (
        (plays["song"] == catalog["title"])
        & (plays["artist"] == catalog["artist_name"])
        & (plays[length] == catalog[duration])
    )
    return plays.join(catalog, cond, "left")
