"""Rules of loading, on rows made up for each test: broken lines, half-given keys, resets, empty ranges, row ids."""

import datetime as dt
from cadence.plans.lookup import session_playlist_lookup, song_at_session_item_lookup, song_listeners_lookup
from cadence.plans.reports import approx_daily_listeners
from cadence.sinks.files import write_partitioned, write_small_partitions
from cadence.sources import tables
from cadence.streaming.backfill import backfill

# Made-up lines: whether each is exactly one JSON object.
LINES = {
    '{"page": "Home", "length": 1.5}': True,
    ' {"page": "Home"} ': True,
    '{"page": "}{"}': True,
    '{"a": 1}{"b": 2}': False,
    '{"a": 1} x}': False,
    '{"a": 1},{"b": 2}': False,
    '{"a": 1}],[{"b": 2}': False,
    '{"a": 1},0],{"b": 2}': False,
    '{"a": 1': False,
    "[1]": False,
    "": False,
}


def _lines(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_path string, line_no int, line string")


def test_half_a_key_finds_nothing(spark, small_root):
    assert song_at_session_item_lookup(spark, small_root).count() == 1
    assert song_at_session_item_lookup(spark, small_root, session_id=-1).count() == 0
    assert song_at_session_item_lookup(spark, small_root, item_in_session=4).count() == 0
    assert session_playlist_lookup(spark, small_root, user_id=17).count() == 0


def test_lookup_reads_a_stored_table(spark, small_root):
    rows = spark.createDataFrame([("made-up title", 3, "A", "B")], "song string, user_id int, first_name string, last_name string")
    rows.write.mode("overwrite").saveAsTable("stored_listeners")
    found = song_listeners_lookup(spark, small_root, "made-up title", table="stored_listeners")
    assert [r["user_id"] for r in found.collect()] == [3]


def test_backfill_of_an_empty_range_returns_no_rows(spark, small_root, tmp_path):
    day = dt.date(1999, 1, 1)
    log, catalog = tables.listen_log(spark, small_root), tables.song_catalog(spark, small_root)
    found = backfill(spark, log, catalog, day, day, str(tmp_path / "fact"), table="backfill_empty")
    assert found.count() == 0 and "file_day" in found.columns


def test_row_ids_are_unique_and_made_after_rows_are_placed(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 3 AS month", "id % 7 AS value")
    write_partitioned(rows, str(tmp_path / "ids"), ["month"], salt=4, key="row_id")
    stored = spark.read.parquet(str(tmp_path / "ids"))
    assert stored.count() == stored.select("row_id").distinct().count() == 1000


def test_small_days_are_counted_within_one(spark, tmp_path):
    start = 1_760_000_000_000 // 86_400_000 * 86_400_000
    rows = [("NextSong", start + day * 86_400_000, str(day * 1000 + user)) for day in range(40) for user in range(99)]
    spark.createDataFrame(rows, "page string, ts long, userId string").write.parquet(str(tmp_path / "listen_log.parquet"))
    found = approx_daily_listeners(spark, str(tmp_path)).collect()
    assert len(found) == 40 and all(abs(r["approx_listeners"] - 99) <= 1 for r in found)


def test_small_partitions_hold_one_file_each(spark, tmp_path):
    path = str(tmp_path / "songs")
    odd = ["AR1", "a/b=c%", "é ü", "", None]  # made up to need escaping in folder names
    rows = [(f"S{i}", odd[i % 5], 2000 + i % 2, float(i)) for i in range(40)]
    songs = spark.createDataFrame(rows, "song_id string, artist_id string, year bigint, duration double")
    assert write_small_partitions(songs.limit(7), path, ["year", "artist_id"]) == 7
    assert write_small_partitions(songs, path, ["year", "artist_id"]) == 40  # replaces the first rows
    stored = spark.read.schema(songs.schema).parquet(path).select(*songs.columns).collect()
    assert sorted(map(tuple, stored), key=str) == sorted(((s, a or None, y, d) for s, a, y, d in rows), key=str)
    folders = [p for p in (tmp_path / "songs").glob("*/*") if p.is_dir()]
    assert len(folders) == 8 and all(len(list(p.iterdir())) == 1 for p in folders)  # no side files either
    assert write_small_partitions(songs.limit(0), path, ["year", "artist_id"]) == 0
    assert not list((tmp_path / "songs").glob("*/*/*"))
