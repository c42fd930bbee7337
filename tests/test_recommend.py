"""Recommendations on listeners made up for the test: each likes the songs of one genre."""

import random
from collections import Counter

import numpy as np

from cadence.plans.reports import recommend
from cadence.plans.reports.recommend import build_recommendations, play_counts, recommend_songs

GENRES, SONGS = 4, 30


def test_held_out_plays_are_found_better_than_by_popularity(spark):
    rng = random.Random(2)
    played, held_out = [], {}
    for user in range(120):
        genre = user % GENRES
        liked = [(f"song {genre}-{i}", "artist") for i in rng.sample(range(SONGS), 18)]
        hit = [(f"song {g}-0", "artist") for g in range(GENRES) if rng.random() < 0.6]  # everyone plays the hits
        held_out[str(user)] = set(liked[:6]) - set(hit)
        played += [(str(user), *song, rng.randint(1, 9)) for song in {*liked[6:], *hit}]
    counts = spark.createDataFrame(played, "user_id string, song string, artist string, plays long")
    found = build_recommendations(counts, 10).collect()
    known = {(u, song) for u, song, *_ in played}
    per_user = Counter(r["user_id"] for r in found)
    assert set(per_user.values()) == {10} and len(per_user) == 120
    assert not any((r["user_id"], r["song"]) in known for r in found)
    hits = sum((r["song"], r["artist"]) in held_out[r["user_id"]] for r in found)
    popular = [song for song, _ in Counter(song for _, song, *_ in played).most_common()]
    by_popularity = 0
    for user, wanted in held_out.items():
        new = [s for s in popular if (user, s) not in known][:10]
        by_popularity += sum((s, "artist") in wanted for s in new)
    assert hits > 1.5 * by_popularity


def test_every_listener_gets_ranked_unplayed_songs(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        found = recommend_songs(spark, root)
        played = play_counts(spark.read.parquet(f"{root}/listen_log.parquet"))
        assert found.columns == ["user_id", "rank", "song", "artist", "score"]
        assert found.select("user_id").distinct().count() == played.select("user_id").distinct().count()
        assert found.join(played, ["user_id", "song", "artist"]).isEmpty()
        assert found.where("rank > 10").isEmpty() and found.count() == found.select("user_id", "rank").distinct().count()


def test_nothing_played_gives_no_rows(spark):
    assert build_recommendations(spark.createDataFrame([], "user_id string, song string, artist string, plays long")).collect() == []


def test_songs_with_short_vectors_are_left_out_without_loss(spark, monkeypatch):
    monkeypatch.setattr(recommend, "SONGS_PER_BLOCK", 20)
    monkeypatch.setattr(recommend, "LISTENERS_PER_BLOCK", 7)
    rng = np.random.default_rng(3)
    users = rng.normal(size=(15, 4)).astype("float32")
    songs = (rng.normal(size=(90, 4)) * rng.exponential(size=(90, 1))).astype("float32")
    heard = [sorted({*rng.integers(0, 90, 12).tolist()}) for _ in users]
    heard[0] = list(range(85))  # fewer songs are left than asked for
    listeners = spark.createDataFrame(
        [(i, u.tolist(), h) for i, (u, h) in enumerate(zip(users, heard, strict=True))],
        "user_no int, factors array<float>, heard array<long>",
    )
    items = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(songs)], "song_no int, factors array<float>")
    found = {(r["user_no"], r["rank"]): r["song_no"] for r in recommend.best_products(listeners, items, 6).collect()}
    want = {}
    for i, u in enumerate(users):
        new = [s for s in np.argsort(-(songs @ u), kind="stable").tolist() if s not in heard[i]]
        want |= {(i, rank): s for rank, s in enumerate(new[:6], 1)}
    assert found == want
