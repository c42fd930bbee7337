"""Warehouse star schema: staged inputs with blanks as NULL, loaded by distinct insert-selects.

The fact pairs every staged event (any page) with every catalog record of the
same title and artist name, cuts times to the second and collapses equal rows.
Dimensions are the distinct rows of their columns, so a key can repeat when its
records disagree (a user who changes level appears once per level).
"""

from cadence.plans.warehouse.builders import (
    build_artists,
    build_plays_by_weekday,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    stage_catalog,
    stage_events,
    warehouse_artists,
    warehouse_plays_by_weekday,
    warehouse_songplays,
    warehouse_songs,
    warehouse_time,
    warehouse_users,
)

__all__ = [
    "build_artists",
    "build_plays_by_weekday",
    "build_songplays",
    "build_songs",
    "build_time",
    "build_users",
    "stage_catalog",
    "stage_events",
    "warehouse_artists",
    "warehouse_plays_by_weekday",
    "warehouse_songplays",
    "warehouse_songs",
    "warehouse_time",
    "warehouse_users",
]
