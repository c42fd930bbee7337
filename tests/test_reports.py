"""Reports and validation queries equal their reference SQL; approximate ones stay within their bounds."""

import math

import pytest

from cadence.plans import reports, validation
from cadence.plans.sqltext import sql_text
from tests.conftest import assert_same_rows, duck

EXACT = [
    (reports, "cadence.plans.reports", "plays_by_hour"),
    (reports, "cadence.plans.reports", "daily_active_users"),
    (reports, "cadence.plans.reports", "plays_by_weekday_level"),
    (reports, "cadence.plans.reports", "session_summary"),
    (reports, "cadence.plans.reports", "user_listening_time"),
    (reports, "cadence.plans.reports", "level_changes"),
    (reports, "cadence.plans.reports", "top_songs_per_level"),
    (reports, "cadence.plans.reports", "listener_retention"),
    (reports, "cadence.plans.reports", "session_gaps"),
    (reports, "cadence.plans.reports", "top_songs_per_day"),
    (validation, "cadence.plans.validation", "input_row_counts"),
    (validation, "cadence.plans.validation", "null_counts"),
    (validation, "cadence.plans.validation", "replayed_events"),
    (validation, "cadence.plans.validation", "late_rows"),
    (validation, "cadence.plans.validation", "repeated_lines"),
    (validation, "cadence.plans.validation", "catalog_fanout"),
    (validation, "cadence.plans.validation", "unmatched_plays"),
    (validation, "cadence.plans.validation", "file_manifest"),
    (validation, "cadence.plans.validation", "file_arrival_lag"),
    (validation, "cadence.plans.validation", "length_mismatches"),
]


def test_level_changes_survive_small_partitions(spark, small_root):
    """A user's events spread over many range partitions still see their predecessors."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        df = reports.level_changes(spark, small_root)
        assert_same_rows(df, sql_text("cadence.plans.reports", "level_changes"), small_root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_approx_daily_listeners_within_bounds(spark, mid_root):
    got = {r["day"]: r["approx_listeners"] for r in reports.approx_daily_listeners(spark, mid_root).collect()}
    _, rows = duck(
        "SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT userId) FROM listen_log "
        "WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '' GROUP BY 1",
        mid_root,
    )
    want = dict(rows)
    assert set(got) == set(want)
    for day, exact in want.items():
        allowed = 1 if exact < 100 else math.ceil(0.05 * exact)
        assert abs(got[day] - exact) <= allowed, (day, got[day], exact)


def test_approx_session_quantiles_within_rank_bounds(spark, mid_root):
    got = reports.approx_session_length_quantiles(spark, mid_root).collect()
    _, rows = duck(
        "WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND sessionId IS NOT NULL) "
        "SELECT level, sessionId, sum(length) FROM p GROUP BY level, sessionId",
        mid_root,
    )
    by_level = {}
    for level, _, v in rows:
        if v is not None:
            by_level.setdefault(level, []).append(v)
    assert {(r["level"], r["q"]) for r in got} == {(lv, q) for lv in by_level for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = by_level[r["level"]]
        n, q, s = len(values), r["q"], r["seconds"]
        assert sum(v <= s + 1e-9 for v in values) >= (q - 0.01) * n
        assert sum(v >= s - 1e-9 for v in values) >= (1 - q - 0.01) * n
