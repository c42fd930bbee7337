"""Listening reports over the activity log and the star tables.

Most reports count events "once per log position": rows that repeat at the same
file and line are one delivery delivered twice, whereas replays at other lines
count again.  Reports first project the few columns they need together with the
position and drop duplicates on that narrow projection, so the shuffle carries
only those columns.
"""

from cadence.plans.reports.listening import (
    approx_daily_listeners,
    approx_session_length_quantiles,
    daily_active_users,
    level_changes,
    listener_retention,
    plays_by_hour,
    plays_by_weekday_level,
    session_gaps,
    session_summary,
    top_artists,
    top_songs,
    top_songs_per_day,
    top_songs_per_level,
    user_listening_time,
)
from cadence.plans.reports.recommend import recommend_songs
from cadence.plans.reports.sessions import peak_concurrent_plays, skipped_songs, songs_heard_together

__all__ = [
    "approx_daily_listeners",
    "approx_session_length_quantiles",
    "daily_active_users",
    "level_changes",
    "listener_retention",
    "peak_concurrent_plays",
    "plays_by_hour",
    "plays_by_weekday_level",
    "recommend_songs",
    "session_gaps",
    "session_summary",
    "skipped_songs",
    "songs_heard_together",
    "top_artists",
    "top_songs",
    "top_songs_per_day",
    "top_songs_per_level",
    "user_listening_time",
]
