"""Jobs that keep what they store: loads from folders, stored lookups, erasure, appended users, named checks."""

import json
import os

import pytest
from cadence.plans.hourly.append import append_users, appended_users, users_append_daily
from cadence.plans.sqltext import sql_text
from tests.conftest import assert_same_rows
from tests.test_handmade import LOG_COLS, T0, _play


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)


def _event(**fields):
    """A made-up log line."""
    return json.dumps({"page": "NextSong", "song": "Blue", "artist": "Mira", "length": 200.5, "ts": T0, "userId": "7",
                       "level": "free", "sessionId": 5, "location": " ", **fields})


SONG = {"song_id": "SO1", "title": "Blue", "artist_id": "AR1", "artist_name": "Mira", "duration": 200.5, "year": 2001, "num_songs": 1}


def _empty(spark, name, schema):
    spark.createDataFrame([], schema).write.mode("overwrite").saveAsTable(name)
    return name


def test_appended_users(spark, any_root, tmp_path):
    assert_same_rows(users_append_daily(spark, any_root, str(tmp_path)), sql_text("cadence.plans.hourly", "users_append_daily"), any_root)


def test_appending_a_day_again_adds_its_rows_again(spark, tmp_path):
    days = [[_play(i, "Blue", "Mira", 1.0, user=u, level=v, f=f"log/2026-11-{day}-events-0000.json") for i, (u, v) in enumerate(users)]
            for day, users in ((25, [("7", "free"), ("7", "free"), ("7", "paid"), ("", "free")]), (26, [("7", "free")]))]
    for rows in (days[0], days[1], days[0]):
        append_users(spark.createDataFrame(rows, LOG_COLS), str(tmp_path))
    found = sorted((r["file_day"].day, r["userid"], r["level"]) for r in appended_users(spark, str(tmp_path)).collect())
    assert found == [(25, 7, "free")] * 2 + [(25, 7, "paid")] * 2 + [(26, 7, "free")]
    assert [r["reason"] for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == ["userid is NULL"] * 2
