"""Relational load (reruns, new files, rejects), daily user upserts, constraint report, export and transforms."""

import tempfile

from pyspark.sql import functions as F

from cadence.plans.relational import relational_songplays, relational_users
from cadence.plans.relational.daily import constraint_violations
from cadence.plans.sqltext import sql_text
from cadence.plans.transform import PLAYS_PER_LEVEL_SQL, run_transform
from tests.conftest import assert_same_rows, duck

PKG = "cadence.plans.relational"


def _inputs(spark, root):
    return spark.read.parquet(f"{root}/song_catalog.parquet"), spark.read.parquet(f"{root}/listen_log.parquet")


def test_constraint_violations(spark, any_root):
    assert_same_rows(constraint_violations(spark, any_root), sql_text(PKG, "constraint_violations"), any_root)


def test_run_transform_sql_and_function(spark, small_root):
    catalog, log = _inputs(spark, small_root)
    inputs = {"listen_log": log, "song_catalog": catalog}
    by_sql = run_transform(spark, PLAYS_PER_LEVEL_SQL, inputs, {"page": "NextSong"})
    _, rows = duck(
        "SELECT level, count(*) FROM listen_log WHERE page = 'NextSong' GROUP BY level", small_root
    )
    assert {r["level"]: r["events"] for r in by_sql.collect()} == dict(rows)

    def plays_of(listen_log, song_catalog, page):
        return listen_log.where(F.col("page") == page).groupBy("level").count()

    by_fn = run_transform(spark, plays_of, inputs, {"page": "NextSong"})
    assert {r["level"]: r["count"] for r in by_fn.collect()} == dict(rows)
