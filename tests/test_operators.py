"""Operators on small hand-built rows: windows, ranks, histograms, top-k,
ordered running sums, per-key latest rows and calendar resampling."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowmart.operators import windows as win
from flowmart.operators.aggregates import (equal_width_histogram, resample_calendar, top_k_concentration,
                                           weighted_mean)
from flowmart.operators.filters import band_upper, bucket_fixed, classify_transfer, latest_per_key, multi_label
from flowmart.operators.joins import bounded_broadcast, exclude_keys, natural_outer_merge


def _days(n):
    return [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(n)]


def test_rolling_strict_and_lenient(spark):
    df = spark.createDataFrame([(d, float(i + 1)) for i, d in enumerate(_days(8))], "date date, x double")
    r = df.select("date", win.rolling_mean("x", 7, "date").alias("m"),
                  win.rolling_mean_strict("x", 7, "date").alias("s"),
                  win.rolling_stddev("x", 7, "date").alias("sd")).orderBy("date").collect()
    assert r[0]["m"] == 1.0 and r[0]["s"] is None and r[0]["sd"] is None
    assert r[6]["s"] == pytest.approx(4.0) and r[7]["s"] == pytest.approx(5.0)
    assert r[5]["s"] is None


def test_rolling_mean_of_constant_never_falls(spark):
    # a steady 100 a day for 10 days: the 7-row mean never falls
    df = spark.createDataFrame([(d, 100.0) for d in _days(10)], "date date, x double")
    ms = [r[0] for r in df.select(win.rolling_mean("x", 7, "date")).orderBy(F.lit(1)).collect()]
    assert all(m == 100.0 for m in ms)


def test_deaccumulate_counter(spark):
    df = spark.createDataFrame([("p", d, v) for d, v in zip(_days(3), [1000.0, 1500.0, 2200.0])],
                               "pool string, date date, total double")
    r = df.select(win.deaccumulate("total", "date", "pool").alias("inc")).collect()
    assert sorted(x["inc"] for x in r) == [500.0, 700.0, 1000.0]


def test_percentile_rank_average_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0), ("e", None)], "k string, x double")
    r = {x["k"]: x["r"] for x in df.select("k", win.percentile_rank("x").alias("r")).collect()}
    assert r == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0, "e": None}


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_ordered_running_sum_matches_single_window(spark, slices):
    rows = [(i % 5, (i * 7) % 11, float(i % 4) - 1.0) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, v double").withColumn("id", F.monotonically_increasing_id())
    order = ["a", "b", "id"]
    got = win.ordered_running_sum(df, "v", order, "run", slices=slices)
    want = df.withColumn("run", F.sum("v").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    g = {r["id"]: r["run"] for r in got.collect()}
    w = {r["id"]: r["run"] for r in want.collect()}
    assert g == pytest.approx(w)


def test_trailing_streak(spark):
    df = spark.createDataFrame([(d, v) for d, v in zip(_days(6), [-1.0, 2.0, -1.0, -3.0, -2.0, None])],
                               "date date, n double")
    assert win.trailing_streak(df, F.col("n") < 0, "date").first()[0] == 0
    df2 = df.where(F.col("n").isNotNull())
    assert win.trailing_streak(df2, F.col("n") < 0, "date").first()[0] == 3
    assert win.trailing_streak(df2.where("n < 0"), F.col("n") < 0, "date").first()[0] == 4


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.9,), (3.0,)], "x double")
    h = {r["bin"]: r["count"] for r in equal_width_histogram(df, "x", 3).collect()}
    assert h == {1: 1, 2: 1, 3: 2}  # the maximum falls in the last bin
    flat = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    hf = {r["bin"]: r["count"] for r in equal_width_histogram(flat, "x", 30).collect()}
    assert hf[1] == 2 and sum(hf.values()) == 2 and len(hf) == 30


def test_top_k_concentration_with_ties(spark):
    df = spark.createDataFrame([("t", "h1", 1, 10.0), ("t", "h2", 1, 10.0), ("t", "h3", 1, 5.0), ("u", "h4", 1, 0.0)],
                               "sym string, transaction_hash string, log_index int, usd double")
    r = {x["sym"]: x["s"] for x in top_k_concentration(df, "usd", 2, ["transaction_hash", "log_index"],
                                                          ["sym"], "s").collect()}
    assert r["t"] == pytest.approx(80.0) and r["u"] is None


def test_weighted_mean_falls_back(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 0.0)], "x double, w double")
    assert df.agg(weighted_mean("x", "w")).first()[0] == 2.0


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (1000.0,), (1000.01,), (100000.0,), (100001.0,), (-5.0,)], "v double")
    labels = [r[0] for r in df.select(bucket_fixed("v", [0.0, 1000.0, 10000.0, 100000.0, float("inf")],
                                                   ["Retail", "Mid", "Large", "Whale"])).collect()]
    assert labels == [None, "Retail", "Mid", "Large", "Whale", None]
    risk = [r[0] for r in df.select(band_upper(F.col("v") / 1000 - 1, [0.0, 0.1, 0.3],
                                               ["Critical", "High", "Medium", "Low"])).collect()]
    assert risk[1] == "Critical" and risk[3] == "Low"


def test_latest_per_key_and_anti_join(spark):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 2, 0, "y"), ("a", 2, 1, "z"), ("b", 1, 1, "w")],
                               "k string, t int, i int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "i"]).collect()}
    assert got == {"a": "z", "b": "w"}
    other = spark.createDataFrame([("b",), (None,)], "k string")
    assert {r["k"] for r in exclude_keys(df, other, "k").collect()} == {"a"}


def test_classify_transfer_withdrawal_wins(spark):
    z = "0x0000000000000000000000000000000000000000"
    df = spark.createDataFrame([(z, "0xa"), ("0xa", z), (z, z), ("0xa", "0xb")], "f string, t string")
    assert [r[0] for r in df.select(classify_transfer("f", "t")).collect()] == [
        "deposit", "withdrawal", "withdrawal", "transfer"]


def test_multi_label_emits_each_rule(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 1.0)], "p double, c double")
    out = multi_label(df, [(F.col("p") > 1, 1), (F.col("c") > 0, 2)], "type")
    assert sorted((r["p"], r["type"]) for r in out.collect()) == [(1.0, 2), (2.0, 1), (2.0, 2)]


def test_resample_weeks_fill_gaps_and_carry(spark):
    days = [dt.date(2026, 1, 5), dt.date(2026, 1, 20)]  # a Monday, and a Tuesday two weeks later
    df = spark.createDataFrame([(d, 1.0, float(i + 1)) for i, d in enumerate(days)], "date date, v double, tvl double")
    r = resample_calendar(df, "date", "week_sun_end", ["v"], ["tvl"]).orderBy("_bucket").collect()
    assert [x["_bucket"] for x in r] == [dt.date(2026, 1, 11), dt.date(2026, 1, 18), dt.date(2026, 1, 25)]
    assert [x["v"] for x in r] == [1.0, 0.0, 1.0]
    assert [x["tvl"] for x in r] == [1.0, 1.0, 2.0]


def test_natural_outer_merge_null_safe(spark):
    a = spark.createDataFrame([("x", None, 1)], "k string, j string, a int")
    b = spark.createDataFrame([("x", None, 2), ("y", "q", 3)], "k string, j string, b int")
    r = sorted(natural_outer_merge(a, b).collect(), key=lambda x: x["k"])
    assert (r[0]["a"], r[0]["b"]) == (1, 2) and r[1]["a"] is None


def test_bounded_broadcast_falls_back(spark):
    dim = spark.range(20)
    assert bounded_broadcast(dim, max_rows=5) is dim          # too large: left to a shuffled join
    assert bounded_broadcast(dim, max_rows=100) is not dim    # small: hinted for broadcast


def _percentile_cases(spark):
    # hand-built values: ties, nulls, a one-value group, a null group and one hot group
    rows = [("hot", float(i % 97) if i % 11 else None) for i in range(3000)]
    rows += [("one", 5.0), ("tie", 2.0), ("tie", 2.0), ("tie", 2.0), ("tie", 9.0), ("nulls", None),
             (None, 1.0), (None, 4.0), ("neg", -3.5), ("neg", 7.25)]
    return spark.createDataFrame(rows, "g string, x double")


def test_exact_percentiles_match_spark_percentile(spark):
    from flowmart.operators.quantiles import exact_percentiles

    df = _percentile_cases(spark)
    fr = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, "x", fr, group=["g"], slices=7).collect()}
    want = {r["g"]: r for r in df.groupBy("g").agg(
        *[F.percentile("x", p).alias(n) for n, p in fr.items()]).where(F.col("p0").isNotNull()).collect()}
    assert set(got) == set(want)
    for g, r in want.items():
        for n in fr:
            assert got[g][n] == pytest.approx(r[n], rel=1e-12, abs=1e-12), (g, n)


def test_exact_percentiles_overall_and_empty(spark):
    from flowmart.operators.quantiles import exact_percentiles

    df = _percentile_cases(spark)
    got = exact_percentiles(df, "x", {"m": 0.5, "q3": 0.75}, slices=5).collect()
    want = df.agg(F.median("x").alias("m"), F.percentile("x", 0.75).alias("q3")).collect()
    assert len(got) == 1
    assert got[0]["m"] == pytest.approx(want[0]["m"]) and got[0]["q3"] == pytest.approx(want[0]["q3"])
    empty = exact_percentiles(df.where("x > 1000"), "x", {"m": 0.5}).collect()
    assert len(empty) == 1 and empty[0]["m"] is None


def test_bounded_broadcast_rechecks_grown_dimension(spark, tmp_path):
    path = str(tmp_path / "dim")
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(path)
    small = spark.read.parquet(path)
    assert bounded_broadcast(small, max_rows=2) is not small
    spark.createDataFrame([(3, "c")], "k int, v string").write.mode("append").parquet(path)
    grown = spark.read.parquet(path)
    assert bounded_broadcast(grown, max_rows=2) is grown       # new file: checked again, now too large


def test_exact_percentiles_count_equal_values_first(spark, monkeypatch):
    from flowmart.operators import quantiles

    sliced = []
    keep = quantiles.ordered_slices
    monkeypatch.setattr(quantiles, "ordered_slices", lambda df, *a: sliced.append(df.count()) or keep(df, *a))
    df = spark.range(2000).selectExpr("CASE WHEN id % 2 = 0 THEN 0 ELSE id END AS x")
    row = quantiles.exact_percentiles(df, "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}, slices=4).first()
    # 1000 zeros, then 1, 3, ... 1999: the median lies between the last zero and 1
    assert (row["q1"], row["m"], row["q3"]) == (0.0, 0.5, 999.5)
    assert sliced == [1001]


def test_align_series_fills_gaps(spark):
    from flowmart.operators.joins import align_series

    a = spark.createDataFrame([(1, 5), (2, 6)], "day int, ins int")
    b = spark.createDataFrame([(2, 7), (3, 8)], "day int, outs int")
    assert sorted(map(tuple, align_series(a, b, "day").collect())) == [(1, 5, 0), (2, 6, 7), (3, 0, 8)]


def test_extract_nested_follows_fields_and_positions(spark):
    from flowmart.functions.structs import extract_nested

    df = spark.createDataFrame([(([("x",), ("y",)],),), (([],),), (None,)], "doc struct<items: array<struct<name: string>>>")
    assert [r[0] for r in df.select(extract_nested("doc", ["items", 1, "name"], "none")).collect()] == ["y", "none", "none"]
