"""Lookup tables: the daily event CSVs consolidated, then three tables keyed for point lookups.

Each table holds one row per primary key, the last write in arrival order
winning, and is stored bucketed by its partition key and sorted by the full key,
so a lookup reads one bucket in clustering order.
"""

from cadence.plans.lookup.builders import (
    build_artist_library,
    build_events,
    build_song_library,
    build_user_library,
    lookup_artist_library,
    lookup_events,
    lookup_song_library,
    lookup_user_library,
    read_lookup_table,
    session_playlist,
    session_playlist_lookup,
    song_at_session_item,
    song_at_session_item_lookup,
    song_listeners,
    song_listeners_lookup,
)

__all__ = [
    "build_artist_library",
    "build_events",
    "build_song_library",
    "build_user_library",
    "lookup_artist_library",
    "lookup_events",
    "lookup_song_library",
    "lookup_user_library",
    "read_lookup_table",
    "session_playlist",
    "session_playlist_lookup",
    "song_at_session_item",
    "song_at_session_item_lookup",
    "song_listeners",
    "song_listeners_lookup",
]
