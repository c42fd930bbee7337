"""End-to-end jobs: files in, tables out; reruns replace; results equal the table builders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.operators.quality import Check, QualityCheckFailed, enforce_checks, run_checks
from cadence.plans import hourly, lookup
from cadence.plans.hourly.refresh import key_violations_report, quality_checks
from cadence.plans.lookup.builders import EVENT_COLUMNS
from cadence.plans.lookup.load import lookup_load
from cadence.plans.sqltext import sql_text
from tests.conftest import assert_same_rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="cadence-job-")


def test_lookup_load_round_trip_and_tables(spark, any_root, out):
    events = lookup_load(spark, any_root, out)
    assert_same_rows(events, sql_text("cadence.plans.lookup", "lookup_events"), any_root)
    with open(next(
        os.path.join(out, "event_datafile_new", f) for f in sorted(os.listdir(os.path.join(out, "event_datafile_new")))
        if f.endswith(".csv")
    ), encoding="utf-8") as fh:
        header = fh.readline()
    assert header.strip() == ",".join(f'"{c}"' for c in EVENT_COLUMNS)
    lookup_load(spark, any_root, out)
    stored = spark.read.parquet(os.path.join(out, "song_library"))
    assert _rows(stored.select("session_id", "item_in_session", "artist", "song", "length")) == _rows(
        lookup.lookup_song_library(spark, any_root)
    )


def test_quality_checks_report(spark, any_root):
    assert_same_rows(quality_checks(spark, any_root), sql_text("cadence.plans.hourly", "quality_checks"), any_root)


def test_checks_stop_at_first_failure_and_raise(spark):
    def one(v):
        return spark.range(1).select(F.lit(v).cast("bigint"))

    report = run_checks(spark, [Check(lambda: one(0), 0), Check(lambda: one(3), 0), Check(lambda: one(0), 0)])
    assert [tuple(r) for r in report.collect()] == [(1, 0, 0, True), (2, 0, 3, False)]
    with pytest.raises(QualityCheckFailed, match="actual 3"):
        enforce_checks(report)
    empty = run_checks(spark, [Check(lambda: spark.range(0).select(F.lit(1)), 0)])
    assert [tuple(r) for r in empty.collect()] == [(1, 0, None, False)]
    assert run_checks(spark, []).count() == 0


def test_key_violations(spark, any_root):
    assert_same_rows(key_violations_report(spark, any_root), sql_text("cadence.plans.hourly", "key_violations"), any_root)


def test_lookup_load_fails_on_unparsable_numbers(spark, out):
    from cadence.plans.lookup.load import run_lookup

    # A made-up event row whose session id is not a number.
    cols = ["src_file", "src_line", *EVENT_COLUMNS]
    row = ("event_data/2026-11-25-events-0000.csv", 0, "Some Artist", "Ann", "F", "0", "Lee", "200.5", "free",
           "Town, ST", "12x", "A Song", "5")
    raw = spark.createDataFrame([row], ", ".join(f"`{c}` {'int' if c == 'src_line' else 'string'}" for c in cols))
    with pytest.raises(Exception, match="not an integer"):
        run_lookup(spark, raw, out, "cadence_lookup_bad_numbers")
