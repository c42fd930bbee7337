"""Results do not depend on the number of shuffle partitions."""

import math

import pytest

from cadence.plans import lookup, relational, reports, validation, warehouse
from cadence.plans.hourly.refresh import key_violations_report
from cadence.session import configure
from cadence.sinks.files import write_partitioned

QUERIES = [
    relational.relational_songs, relational.relational_users, lookup.lookup_user_library,
    warehouse.warehouse_artists, reports.session_summary, reports.level_changes, reports.top_songs_per_level,
    validation.unmatched_plays, reports.session_gaps,
]


def _key(row):
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def _same(a, b) -> bool:
    """Equal rows; floating sums may differ in their last bits with the order of addition."""
    return all(
        math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_with_other_partition_counts(spark, odd_root, query):
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    old, old_first = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(first, None)
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set(first, n)
            results.append(sorted(map(tuple, query(spark, odd_root).collect()), key=_key))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset(first) if old_first is None else spark.conf.set(first, old_first)
    assert len(results[0]) == len(results[1])
    assert all(_same(a, b) for a, b in zip(*results))


def test_logs_are_read_in_small_splits_unless_the_session_says_otherwise(spark):
    size = "spark.sql.files.maxPartitionBytes"
    fresh, tuned = spark.newSession(), spark.newSession()
    tuned.conf.set(size, "64m")
    assert configure(fresh).conf.get(size) == "16m" and configure(tuned).conf.get(size) == "64m"


def test_a_small_month_is_stored_in_one_file(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 3 AS month", "id AS value")
    write_partitioned(rows, str(tmp_path / "months"), ["month"], salt=8)
    assert len(list((tmp_path / "months").glob("month=*/*.parquet"))) == 3


@pytest.mark.parametrize("query", [validation.repeated_lines, validation.replayed_events])
def test_only_repeated_rows_are_compared_in_full(spark, small_root, capsys, query):
    query(spark, small_root).explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_repeated_keys_are_counted_after_the_shuffle(spark, small_root, capsys):
    key_violations_report(spark, small_root).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert configure(spark.newSession()).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
