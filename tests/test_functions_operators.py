"""Column functions and generic operators, checked against hand-computed values and brute-force models."""

import datetime as dt
import hashlib
import random
from decimal import Decimal

import pytest

from cadence.functions import (
    blank_to_null,
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    md5_key,
    parse_int_strict,
    round_half_away,
    text_round_half_away,
    truncate_to_second,
)
from cadence.operators.dedup import keep_first, keep_last
from cadence.operators.keys import dense_key
from cadence.operators.ordered import previous_in_order
from cadence.plans.validation.inputs import glob_to_regex


def _ms(y, mo, d, h=0, mi=0, s=0, ms=0):
    return int(dt.datetime(y, mo, d, h, mi, s, ms * 1000, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_calendar_parts_iso_weeks_and_weekdays(spark):
    rows = [(_ms(2026, 12, 31, 23, 59, 59, 999),), (_ms(2027, 1, 4, 0, 0, 0, 1),), (_ms(2026, 11, 29, 12),)]
    df = spark.createDataFrame(rows, "ts bigint").select(epoch_ms_to_timestamp("ts").alias("t"))
    mon = df.select(*calendar_parts("t", "monday0")).collect()
    sun = df.select(*calendar_parts("t", "sunday0")).collect()
    assert tuple(mon[0]) == (23, 31, 53, 12, 2026, 3)
    assert tuple(mon[1]) == (0, 4, 1, 1, 2027, 0)
    assert tuple(mon[2])[-1] == 6 and tuple(sun[2])[-1] == 0
    assert tuple(sun[0])[-1] == 4


def test_second_conversions_drop_milliseconds(spark):
    df = spark.createDataFrame([(_ms(2026, 12, 1, 10, 0, 5, 999),)], "ts bigint")
    row = df.select(
        epoch_ms_to_second("ts").alias("a"), truncate_to_second(epoch_ms_to_timestamp("ts")).alias("b")
    ).first()
    assert row["a"] == row["b"] == dt.datetime(2026, 12, 1, 10, 0, 5)


def test_md5_key_text_and_nulls(spark):
    df = spark.createDataFrame([(42, _ms(2026, 12, 1, 10, 0, 5, 7)), (None, _ms(2026, 12, 1)), (7, None)],
                               "s int, ts bigint")
    got = [r[0] for r in df.select(md5_key("s", epoch_ms_to_second("ts"))).collect()]
    assert got[0] == hashlib.md5(b"422026-12-01 10:00:05").hexdigest()
    assert got[1] is None and got[2] is None


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5, "2.5"), (-2.5, "-2.5"), (219.49999, "219.49999"), (0.5, "1762096577713.5")],
                               "d double, t string")
    got = [tuple(r) for r in df.select(round_half_away("d"), text_round_half_away("t")).collect()]
    assert got == [(Decimal(3), Decimal(3)), (Decimal(-3), Decimal(-3)), (Decimal(219), Decimal(219)),
                   (Decimal(1), Decimal(1762096577714))]


def test_blank_to_null_and_strict_ints(spark):
    df = spark.createDataFrame([("",), (" \t\n",), (" a ",), (None,)], "x string")
    assert [r[0] for r in df.select(blank_to_null("x")).collect()] == [None, None, " a ", None]
    ok = spark.createDataFrame([("12",), ("",)], "x string").select(parse_int_strict("x")).collect()
    assert [r[0] for r in ok] == [12, None]
    with pytest.raises(Exception, match="not an integer"):
        spark.createDataFrame([("1x",)], "x string").select(parse_int_strict("x")).collect()


def test_glob_to_regex():
    import re

    rx = re.compile(glob_to_regex("*.json"))
    assert rx.match("2026-11-25-events-0000.json") and not rx.match("a.json.txt") and not rx.match("a/b.json")
    assert re.match(glob_to_regex("2026-1?-*.[jJ]son"), "2026-11-25.Json")
    assert not re.match(glob_to_regex("[!a]*"), "abc")


def _skewed(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}", rnd.randint(0, 50), i, rnd.choice("ab"))
            for i in range(n)]
    return rows, spark.createDataFrame(rows, "g string, t int, pos int, v string")


def test_dense_key_equals_global_ranking_under_skew(spark):
    rows, df = _skewed(spark)
    keyed = dense_key(df, ["t", "pos"], name="id", start=10, num_partitions=7)
    got = {r["pos"]: r["id"] for r in keyed.collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    assert got == {r[2]: 10 + i for i, r in enumerate(order)}


def test_previous_in_order_equals_brute_force_with_a_hot_group(spark):
    rows, df = _skewed(spark)
    got = {r["pos"]: r["prev"] for r in previous_in_order(df, ["g"], ["t", "pos"], "v", "prev", 9).collect()}
    want, last = {}, {}
    for g, t, pos, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[pos] = last.get(g)
        last[g] = v
    assert got == want


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, None), ("a", 3, "z")], "k string, o int, v string")
    assert sorted(map(tuple, keep_first(df, ["k"], ["o"]).collect())) == [("a", 1, "y"), ("b", 5, None)]
    assert sorted(map(tuple, keep_last(df, ["k"], ["o"]).collect())) == [("a", 3, "z"), ("b", 5, None)]


def test_dense_key_on_text_order_uses_ranges(spark):
    rows, df = _skewed(spark)
    keyed = dense_key(df, ["g", "pos"], name="id", num_partitions=5)
    got = {r["pos"]: r["id"] for r in keyed.collect()}
    order = sorted(rows, key=lambda r: (r[0], r[2]))
    assert got == {r[2]: i for i, r in enumerate(order)}


def test_dense_key_with_null_and_hot_leading_values(spark):
    rows = [(None if i % 11 == 0 else (5 if i % 3 == 0 else i), i) for i in range(300)]
    df = spark.createDataFrame(rows, "t int, pos int")
    got = {r["pos"]: r["id"] for r in dense_key(df, ["t", "pos"], name="id", num_partitions=6).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {r[1]: i for i, r in enumerate(order)}


def test_row_in_file_counts_from_zero_per_file(spark):
    from cadence.operators.keys import row_in_file

    rows = [("big.json" if i % 4 else f"f{i % 3}.json", i * 3, f"r{i}") for i in range(80)]
    df = spark.createDataFrame(rows, "src_file string, src_line int, v string")
    got = {r["v"]: r["pos"] for r in row_in_file(df, "src_file", "src_line", "pos").collect()}
    want = {}
    for f in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == f), key=lambda r: r[1])):
            want[r[2]] = i
    assert got == want
