"""Keyed relational star schema: songs, artists, users, time and a songplays fact.

Dimension rows are chosen in arrival order (source file, then line): songs and
artists take the first record of each catalog file and then the first row per
key, users keep the names of their first play and the level of their last, and
the fact holds every play once with a dense key in time order.  The song of a
play is resolved by a join on title, artist name and duration (compared as
32-bit floats), picking the lowest song id when several match.
"""

from cadence.plans.relational.builders import (
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    plays_of,
    relational_artists,
    relational_songplays,
    relational_songs,
    relational_time,
    relational_users,
    star_preview,
)

__all__ = [
    "build_artists",
    "build_songplays",
    "build_songs",
    "build_time",
    "build_users",
    "plays_of",
    "relational_artists",
    "relational_songplays",
    "relational_songs",
    "relational_time",
    "relational_users",
    "star_preview",
]
