"""Hourly refresh layout: a play fact keyed by an MD5 of session and second, and four dimensions.

Durations, lengths and coordinates are stored as whole numbers (``decimal(18,0)``,
rounded half away from zero), so the fact's left join to the catalog compares
title, artist name and the rounded length.  Dimensions keep NULL keys; loading
rejects them and the data-quality checks count them.
"""

from cadence.plans.hourly.builders import (
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    hourly_artists,
    hourly_songplays,
    hourly_songs,
    hourly_time,
    hourly_users,
)

__all__ = [
    "build_artists",
    "build_songplays",
    "build_songs",
    "build_time",
    "build_users",
    "hourly_artists",
    "hourly_songplays",
    "hourly_songs",
    "hourly_time",
    "hourly_users",
]
