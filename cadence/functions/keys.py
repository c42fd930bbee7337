"""Generated key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id's text followed by the time as ``yyyy-MM-dd HH:mm:ss``.

    ``concat`` (not ``concat_ws``) so that a NULL in either part gives a NULL key.
    """
    s = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(s.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))
