"""Physical plans: no row-at-a-time Python, filters and column pruning reach the scan, partial top-k before shuffles."""

import contextlib
import io

import pytest

from cadence.plans import hourly, lookup, relational, reports, validation, warehouse


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


QUERIES = [
    relational.relational_users, relational.relational_time, lookup.lookup_song_library,
    warehouse.warehouse_users, warehouse.warehouse_time, hourly.hourly_songplays,
    reports.plays_by_hour, reports.session_summary, reports.user_listening_time, reports.top_songs_per_level,
    validation.unmatched_plays, validation.catalog_fanout,
    reports.approx_session_length_quantiles,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_row_functions(spark, small_root, query):
    text = plan_text(query(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in text, node


def test_play_filter_and_columns_reach_the_scan(spark, small_root):
    text = plan_text(reports.plays_by_hour(spark, small_root))
    assert "EqualTo(page,NextSong)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "userAgent" not in read_schema and "location" not in read_schema


def test_top_k_per_level_limits_before_the_shuffle(spark, small_root):
    text = plan_text(reports.top_songs_per_level(spark, small_root))
    assert text.count("WindowGroupLimit") >= 2


def test_first_row_per_key_combines_before_the_shuffle(spark, small_root):
    text = plan_text(relational.relational_users(spark, small_root))
    assert "partial_min" in text and "partial_max" in text
