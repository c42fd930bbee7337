"""Stored lookup tables are bucketed by their partition key and sorted by the full key; lookups read them in order."""

import tempfile

import contextlib
import io
import os

from cadence.plans.lookup import read_lookup_table, session_playlist, song_at_session_item, song_listeners
from cadence.plans.lookup.load import run_lookup
from tests.conftest import duck


def _describe(spark, table):
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def test_tables_are_clustered_and_lookups_ordered(spark, small_root):
    out = tempfile.mkdtemp(prefix="cadence-lookup-")
    raw = spark.read.parquet(f"{small_root}/event_csv.parquet")
    result = run_lookup(spark, raw, out, "cadence_lookup_test")
    song_lib = _describe(spark, result.tables["song_library"])
    assert song_lib["Bucket Columns"] == "[`session_id`]"
    assert song_lib["Sort Columns"] == "[`session_id`, `item_in_session`]"
    user_lib = _describe(spark, result.tables["user_library"])
    assert user_lib["Bucket Columns"] == "[`song`]"
    buckets = int(song_lib["Num Buckets"])
    for name in ("song_library", "artist_library", "user_library"):
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".parquet")]
        assert len(files) <= buckets, (name, len(files))

    artist_lib = spark.table(result.tables["artist_library"])
    key = artist_lib.select("user_id", "session_id").orderBy("user_id", "session_id").first()
    rows = session_playlist(artist_lib, key["user_id"], key["session_id"]).collect()
    items = [r["item_in_session"] for r in rows]
    assert items == sorted(items) and len(items) == len(set(items)) and items

    _, expected = duck(
        "SELECT count(DISTINCT itemInSession) FROM event_csv WHERE artist <> '' AND userId = "
        f"'{key['user_id']}' AND sessionId = '{key['session_id']}'",
        small_root,
    )
    assert len(items) == expected[0][0]

    song_lib_df = read_lookup_table(spark, result.tables["song_library"])
    assert song_at_session_item(song_lib_df, None, 1).count() == 0
    some = song_lib_df.first()
    point = song_at_session_item(song_lib_df, some["session_id"], some["item_in_session"])
    assert point.count() == 1
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        point.explain(mode="formatted")
    assert "SelectedBucketsCount: 1 out of" in buf.getvalue()

    users = spark.table(result.tables["user_library"])
    title = users.first()["song"]
    ids = [r["user_id"] for r in song_listeners(users, title).collect()]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    assert song_listeners(users, title + " ").count() == 0 or title.endswith(" ")
    assert result.event_rows == raw.where("artist <> ''").count()
