"""Reports on what happens within sessions, on rows made up for the tests and against SQL and brute force."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cadence.plans import reports, validation
from cadence.plans.reports.sessions import build_peak_concurrent_plays, build_skipped_songs, build_songs_heard_together
from cadence.plans.sqltext import sql_text
from cadence.plans.validation.inputs import build_song_match_suggestions
from cadence.sinks.files import write_new
from tests.conftest import assert_same_rows
from tests.test_handmade import LOG_COLS, T0, _play

QUERIES = [
    (reports, "cadence.plans.reports", "skipped_songs"),
    (reports, "cadence.plans.reports", "songs_heard_together"),
    (reports, "cadence.plans.reports", "peak_concurrent_plays"),
    (validation, "cadence.plans.validation", "song_match_suggestions"),
]


@pytest.mark.parametrize(("module", "package", "name"), QUERIES)
def test_equals_sql(spark, any_root, module, package, name):
    assert_same_rows(getattr(module, name)(spark, any_root), sql_text(package, name), any_root)


def test_only_a_later_time_cuts_a_song_short(spark):
    log = [
        _play(0, "Blue", "Mira", 200.0),
        _play(9, "Blue", "Mira", 200.0, ts=T0),  # another event of the same moment
        _play(1, None, None, None, ts=T0 + 199_999, page="Home"),  # one millisecond before its end
        _play(2, "Red", "Kit", 60.0, ts=T0 + 300_000),
        _play(3, "Red", "Kit", 60.0, ts=T0 + 360_000),  # right at its end
        _play(4, "Late", "Kit", 60.0, ts=T0 + 420_000),  # ends the session
        _play(0, "Blue", "Mira", 200.0, session=6),  # alone in its session
        _play(1, None, None, 50.0, session=7),
        _play(2, None, None, None, ts=T0 + 1, session=7, page="Help"),
        _play(3, "Nan", "Kit", float("nan"), session=7),
        _play(4, "No session", "Kit", 60.0, session=None),
        _play(5, "No session", "Kit", 60.0, ts=T0 + 5, session=None),
    ]
    log += [log[0], (*log[3][:1], 77, *log[3][2:])]  # delivered twice, and replayed at another line
    found = {(r["song"], r["artist"]): (r["plays"], r["skipped"]) for r in build_skipped_songs(spark.createDataFrame(log, LOG_COLS)).collect()}
    assert found == {("Blue", "Mira"): (3, 2), (None, None): (1, 1)}


@pytest.mark.parametrize("paired_songs", [1, 4, 8, 500])
def test_songs_heard_together_with_long_sessions(spark, paired_songs):
    """Whether a session's songs are paired or counted by classes makes no difference."""
    rng = random.Random(4)
    songs = [(f"song {i % 23:02}", f"artist {i % 2}") for i in range(46)]
    sessions = {s: rng.sample(songs, rng.choice([1, 2, 3, 5, 9, 30])) for s in range(14)}
    rows = [("NextSong", s, *song) for s, heard in sessions.items() for song in heard * 2]
    rows += [("Home", 1, "song 00", "artist 0"), ("NextSong", None, "song 01", "artist 1"), ("NextSong", 2, None, "artist 1")]
    log = spark.createDataFrame(rows, "page string, sessionId int, song string, artist string")
    counts = Counter(pair for heard in sessions.values() for pair in permutations(heard, 2))
    companions = defaultdict(list)
    for (song, other), n in counts.items():
        companions[song].append((-n, other))
    want = {(*song, i, *other, -n) for song, ranked in companions.items() for i, (n, other) in enumerate(sorted(ranked)[:3], 1)}
    assert {tuple(r) for r in build_songs_heard_together(log, 3, paired_songs).collect()} == want


def test_each_pair_of_songs_is_counted_once(spark, small_root, capsys):
    reports.songs_heard_together(spark, small_root).explain()
    assert re.search(r"id#\d+L < other#\d+L", capsys.readouterr().out)


def test_sessions_are_compared_by_song_numbers(spark, small_root, monkeypatch):
    """Names move once, to get their numbers; without very long sessions, pairing needs no session sizes."""
    written = []

    def noted(df, *parts):
        written.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_new(df, *parts)

    monkeypatch.setattr("cadence.plans.reports.sessions.write_new", noted)
    paired = reports.songs_heard_together(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Aggregate \[(\w+)#\w+, (\w+)#\w+", written[0])[0] == ("sessionId", "id")
    assert not re.search(r"Aggregate \[sessionId#\w+, song#", written[0])
    assert "LeftSemi" not in paired and "LeftAnti" not in paired


def test_plays_running_at_midnight_count_for_both_days(spark):
    midnight = T0 // 86_400_000 * 86_400_000
    log = [
        _play(0, "A", "K", 100.2, ts=midnight - 50_000, session=1),  # runs for 101 seconds
        _play(0, "B", "K", 100.0, ts=midnight - 40_000, session=2),
        _play(1, "C", "K", 100.0, ts=midnight - 30_000, session=2),  # ends B
        _play(0, "D", "K", 10.0, ts=midnight + 51_000, session=3),  # begins as A ends
        _play(0, "E", "K", 0.0, ts=midnight + 60_000, session=3),
        _play(0, "F", "K", 100.0, ts=midnight - 20_000, session=None),
    ]
    found = [tuple(r) for r in build_peak_concurrent_plays(spark.createDataFrame([*log, log[0]], LOG_COLS)).orderBy("day").collect()]
    moment = dt.datetime.fromtimestamp(midnight / 1000, dt.timezone.utc).replace(tzinfo=None)
    assert found == [
        ((moment - dt.timedelta(days=1)).date(), 3, moment - dt.timedelta(seconds=20)), (moment.date(), 3, moment),
    ]


def test_suggestions_ignore_case_and_outer_blanks(spark):
    unmatched = spark.createDataFrame(
        [("\tblue Moon\r\n", "MIRA", 3), ("blue  moon", "Mira", 1), ("ΟΔΟΣ", "éa", 2), (" ", "Mira", 1), (None, "Mira", 1)],
        "song string, artist string, plays long",
    )
    catalog = spark.createDataFrame(
        [("Blue Moon", "Mira"), ("Blue Moon", "Mira"), ("BLUE MOON ", "Mira"), ("οδος", "ÉA"), ("οδοσ", "ea"), ("", "Mira")],
        "title string, artist_name string",
    )
    found = {tuple(r) for r in build_song_match_suggestions(unmatched, catalog).collect()}
    assert found == {
        ("\tblue Moon\r\n", "MIRA", "Blue Moon", "Mira", 3), ("\tblue Moon\r\n", "MIRA", "BLUE MOON ", "Mira", 3),
        ("ΟΔΟΣ", "éa", "οδος", "ÉA", 2),
    }
