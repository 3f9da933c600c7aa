"""Scalar expressions on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowmart.functions.amounts import coerce_numeric, is_bad_amount, scale_amount
from flowmart.functions.ratios import change, finite_or_zero, pct_change, ratio_or_inf, safe_ratio
from flowmart.functions.text import normalize_address, slug
from flowmart.functions.time import (epoch_to_date, epoch_to_timestamp, month_end, week_ending_sunday,
                                     week_starting_sunday)


def test_scale_amount_exact_and_dirty(spark):
    rows = [
        ("1", 18, Decimal("0.000000000000000001")),
        ("  1000000 ", 6, Decimal("1")),
        ("\t2500000\n", 6, Decimal("2.5")),
        ("00012345678", 8, Decimal("0.12345678")),
        ("99999999999999999999" + "0" * 18, 18, Decimal("99999999999999999999")),
        ("1" + "0" * 38, 18, None),          # 21 integer digits: beyond decimal(38,18)
        ("9" * 45, 18, None),
        ("-1500000", 6, None),
        ("0x1bc16d674ec80000", 18, None),
        ("12.5e18", 18, None),
        ("NaN", 18, None),
        ("null", 18, None),
        ("", 18, None),
        (None, 18, None),
    ]
    df = spark.createDataFrame(rows, "raw string, dec int, want decimal(38,18)")
    got = df.select(scale_amount("raw", F.col("dec")).alias("v"), "want").collect()
    for r in got:
        assert r["v"] == r["want"]


def test_bad_amount_flags(spark):
    df = spark.createDataFrame([(" 12 ",), ("1" * 38,), ("1" * 39,), ("-1",), ("",), (None,)], "a string")
    assert [r[0] for r in df.select(is_bad_amount("a")).collect()] == [False, False, True, True, True, True]


def test_epoch_units_and_utc_dates(spark):
    sec = 1748807376  # 2025-06-01 19:49:36 UTC
    df = spark.createDataFrame([(sec,), (sec * 1000,), (sec * 1_000_000,), (86399,)], "e long")
    out = df.select(epoch_to_timestamp("e").alias("ts"), epoch_to_date("e").alias("d")).collect()
    assert {r["d"] for r in out[:3]} == {dt.date(2025, 6, 1)}
    assert out[3]["d"] == dt.date(1970, 1, 1)
    assert len({r["ts"] for r in out[:3]}) == 1


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 4),), (dt.date(2026, 1, 5),), (dt.date(2026, 2, 10),)], "d date")
    r = df.select(week_ending_sunday("d").alias("we"), week_starting_sunday("d").alias("ws"),
                  month_end("d").alias("me")).collect()
    assert r[0]["we"] == dt.date(2026, 1, 4) and r[1]["we"] == dt.date(2026, 1, 11)   # Sunday closes its week
    assert r[0]["ws"] == dt.date(2026, 1, 4) and r[1]["ws"] == dt.date(2026, 1, 4)    # Sunday opens its week
    assert r[2]["me"] == dt.date(2026, 2, 28)


def test_ratios(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 2.0)], "a double, b double")
    r = df.select(safe_ratio("a", "b").alias("s"), ratio_or_inf("a", "b").alias("i"), change("a", "b").alias("c"),
                  pct_change("a", "b").alias("p"), finite_or_zero(ratio_or_inf("a", "b")).alias("f")).collect()
    assert r[0]["s"] is None and r[0]["i"] == float("inf") and r[0]["f"] == 0.0
    assert r[1]["i"] == float("inf") and r[1]["c"] is None and r[1]["p"] is None
    assert r[2]["s"] == 1.5 and r[2]["c"] == pytest.approx(0.5) and r[2]["p"] == pytest.approx(50.0)
    assert r[3]["s"] is None and r[3]["f"] == 0.0


def test_text(spark):
    df = spark.createDataFrame([("  0xABCdef \t",), (None,), ("PUSD · BTC 🌊",)], "a string")
    r = df.select(normalize_address("a").alias("n"), slug("a").alias("s")).collect()
    assert r[0]["n"] == "0xabcdef" and r[1]["n"] is None
    assert r[2]["s"] == "pusd_btc_"


def test_coerce_numeric_lenient(spark):
    rows = [(" 12.5 ",), ("1e3",), ("NaN",), ("inf",), ("-Infinity",), ("abc",), ("",), (None,), ("-4",)]
    df = spark.createDataFrame(rows, "v string")
    got = [(r["a"], r["b"]) for r in df.select(coerce_numeric("v").alias("a"), coerce_numeric("v", 0).alias("b")).collect()]
    assert got == [(12.5, 12.5), (1000.0, 1000.0), (None, 0.0), (None, 0.0), (None, 0.0), (None, 0.0),
                   (None, 0.0), (None, 0.0), (-4.0, -4.0)]
