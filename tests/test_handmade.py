"""Fact builders on small hand-made rows with odd values, checked against brute-force Python models.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal


from cadence.plans import hourly, relational, warehouse

LOG_COLS = (
    "src_file string, src_line int, artist string, auth string, firstName string, gender string, "
    "itemInSession int, lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId int, song string, status int, ts bigint, userAgent string, "
    "userId string"
)
CAT_COLS = (
    "src_file string, src_line int, song_id string, num_songs int, title string, artist_id string, "
    "artist_name string, artist_latitude double, artist_longitude double, artist_location string, "
    "duration double, year int"
)
T0 = 1796000000123  # an event time in epoch milliseconds


def _play(line, song, artist, length, ts=T0, user="7", level="free", page="NextSong", session=5, f="log/a.json"):
    return (f, line, artist, "Logged In", "Ann", "F", line, "Lee", length, level, "Town", "PUT", page, 1.0,
            session, song, 200, ts, "agent", user)


CATALOG = [
    ("s/1.json", 0, "SO2", 1, "Blue", "AR1", "Mira", 1.0, 2.0, "Oslo", 200.12345, 2001),
    ("s/2.json", 0, "SO1", 1, "Blue", "AR1", "Mira", None, None, " ", 200.12345, 0),  # same title, artist, length
    ("s/3.json", 0, "SO3", 1, "Blue", "AR2", "mira", None, None, "", 240.5, 1999),  # other case of the name
    ("s/4.json", 0, None, 1, "Red", "AR3", "Kit", None, None, None, 100.0, 0),  # no song id
    ("s/4.json", 1, "SO4", 1, "Red", "AR3", "Kit", None, None, None, 100.4, 0),  # second record of a file
    ("s/5.json", 0, "SO5", 1, " Blue", "AR1", "Mira", None, None, "Oslo", 200.12345, 2001),  # leading blank
]
LOG = [
    _play(0, "Blue", "Mira", 200.12345),
    _play(1, "Blue", "Mira", 200.12345),  # replayed at another line
    _play(1, "Blue", "Mira", 200.12345),  # the same line delivered twice
    _play(2, "blue", "Mira", 200.12345),  # other case: matches nothing
    _play(3, "Red", "Kit", 100.4, ts=T0 + 999),
    _play(4, "Blue", "Mira", 200.0, page="Home"),  # not a play
    _play(5, None, None, None, page="Home", user=""),
    _play(6, "Blue", "Mira", 200.12345, ts=None),
]


def _frames(spark):
    return spark.createDataFrame(LOG, LOG_COLS), spark.createDataFrame(CATALOG, CAT_COLS)


def _second(ts):
    return None if ts is None else dt.datetime.fromtimestamp(ts // 1000, dt.timezone.utc).replace(tzinfo=None)


def _whole(x):
    return None if x is None else Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def test_warehouse_fact_collapses_equal_rows(spark):
    log, catalog = _frames(spark)
    staged = warehouse.stage_events(log)
    got = warehouse.build_songplays(staged, warehouse.stage_catalog(catalog)).drop("songplay_id")
    want = {
        (_second(p[17]), int(p[19]), p[9], c[2], c[5], p[14], p[10], p[18])
        for p in LOG for c in CATALOG
        if p[15] and p[15].strip() and p[15] == c[4] and p[2] == c[6]
    }
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_relational_fact_picks_lowest_song_id_and_never_multiplies(spark):
    log, catalog = _frames(spark)
    songs, artists = relational.build_songs(catalog), relational.build_artists(catalog)
    fact = relational.build_songplays(log, songs, artists).orderBy("songplay_id").collect()
    plays = sorted((p for p in LOG if p[12] == "NextSong" and p[17] is not None), key=lambda p: (p[17], p[0], p[1]))
    assert [r["songplay_id"] for r in fact] == list(range(len(plays)))
    assert [r["song_id"] for r in fact] == ["SO1", "SO1", "SO1", None, None]
    assert [r["start_time"] for r in fact] == [_second(p[17]) + dt.timedelta(milliseconds=p[17] % 1000) for p in plays]


def test_hourly_fact_left_join_on_rounded_length(spark):
    log, catalog = _frames(spark)
    got = sorted(((r["start_time"], r["songid"]) for r in hourly.build_songplays(log, catalog).collect()), key=repr)
    want = []
    for p in (p for p in LOG if p[12] == "NextSong"):
        hits = [
            c for c in CATALOG
            if p[15] is not None and p[15] == c[4] and p[2] == c[6]
            and p[8] is not None and c[10] is not None and _whole(p[8]) == _whole(c[10])
        ]
        want += [(_second(p[17]), c[2]) for c in hits] or [(_second(p[17]), None)]
    assert got == sorted(want, key=repr)
