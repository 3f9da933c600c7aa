"""Sinks: idempotent loads, keyed merges, consecutive ids, dated exports, text
round trips, validation and layer tables. Rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmart.jobs import layers, loads, refresh
from flowmart.plans import bridge
from flowmart.sources import sinks
from flowmart.sources.tables import Tables


def test_append_new_keys_is_idempotent_and_keeps_batch_repeats(spark, tmp_path):
    target = str(tmp_path / "t")
    b1 = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y")], "h string, i int, v string")
    sinks.append_new_keys(b1, target, ["h", "i"])
    assert spark.read.parquet(target).count() == 3          # repeats inside one batch are kept
    b2 = spark.createDataFrame([("b", 1, "changed"), ("c", 2, "z")], "h string, i int, v string")
    sinks.append_new_keys(b2, target, ["h", "i"])
    sinks.append_new_keys(b2, target, ["h", "i"])
    rows = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert rows == [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y"), ("c", 2, "z")]   # never updates
    with pytest.raises(sinks.MissingColumnsError):
        sinks.append_new_keys(b2.drop("i"), target, ["h", "i"])


def test_merge_by_key(spark, tmp_path):
    target = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    batch = spark.createDataFrame([("k2", 20), ("k3", 30)], "k string, v int")
    merged = sinks.merge_by_key(batch, target, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("k1", 1), ("k2", 20), ("k3", 30)]
    again = sinks.merge_by_key(batch, merged, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.merge_by_key(batch.union(batch), target, ["k"])


def test_append_with_ids_consecutive(spark, tmp_path):
    target = str(tmp_path / "ids")
    df = spark.createDataFrame([(s,) for s in ["c", "a", "b", "e", "d"]], "stake_id string")
    out = sinks.append_with_ids(df.repartition(3), target, ["stake_id"])
    assert sorted((r["id"], r["stake_id"]) for r in out.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    more = sinks.append_with_ids(spark.createDataFrame([("z",), ("y",)], "stake_id string"), target, ["stake_id"])
    assert sorted((r["id"], r["stake_id"]) for r in more.collect()) == [(6, "y"), (7, "z")]


def test_dated_export_replaces_only_its_partition(spark, tmp_path):
    root = str(tmp_path / "exp")
    df = spark.createDataFrame([(dt.date(2026, 1, 1), 1.5)], "date date, v double")
    sinks.dated_export(df, root, "2026-01-01")
    sinks.dated_export(df.withColumn("v", F.lit(2.5)), root, "2026-01-02")
    back = sinks.dated_export(df, root, "2026-01-01")
    assert [tuple(r) for r in back.collect()] == [(dt.date(2026, 1, 1), 1.5)]
    other = spark.read.option("header", True).schema(df.schema).csv(f"{root}/as_of=2026-01-02")
    assert [r["v"] for r in other.collect()] == [2.5]


def test_csv_replay_equals_original(spark, sf01, tmp_path):
    got = loads.csv_replay_from(spark, sf01, str(tmp_path / "csv"))
    want = bridge.daily_flows(bridge.staged_from(spark, sf01))
    g = {r["date"]: tuple(r) for r in got.collect()}
    w = {r["date"]: tuple(r) for r in want.collect()}
    assert g.keys() == w.keys()
    for d in w:
        assert g[d] == pytest.approx(w[d])


def test_validate_table(spark, sf01):
    ev = Tables(spark, sf01).bridge_events
    r = sinks.validate_table(ev).first()
    assert r["rows"] == ev.count() and r["repeated_rows"] == r["rows"] - r["distinct_keys"]
    with pytest.raises(sinks.MissingColumnsError):
        sinks.validate_table(ev.drop("amount"))
    with pytest.raises(sinks.EmptyTableError):
        sinks.validate_table(ev.limit(0))


def test_conform_table_names_and_times(spark):
    # mixed-case names and temporal-looking columns, made up for the test
    df = spark.createDataFrame([("1748807376", "2026-01-05", "0xab", 3.0)],
                               "timestamp_ string, Created_Date string, transactionHash_ string, Amount_USD double")
    out = sinks.conform_table(df, times=["timestamp_", "Created_Date"])
    assert out.columns == ["timestamp_", "created_date", "transactionhash_", "amount_usd"]
    r = out.first()
    assert r["timestamp_"].year == 2025 and r["created_date"].day == 5 and r["transactionhash_"] == "0xab"


def test_append_with_ids_job_returns_only_new_rows(spark, sf001, tmp_path):
    target = str(tmp_path / "stakes")
    first, again = (loads.append_with_ids_from(spark, sf001, target) for _ in range(2))
    count = first.count()
    assert again.count() == count and again.agg(F.min("id")).first()[0] == count + 1


def test_conform_table_leaves_undeclared_text_alone(spark):
    df = spark.createDataFrame([("alice", "soon")], "Candidate string, time_note string")  # made up for the test
    assert tuple(sinks.conform_table(df).first()) == ("alice", "soon")


def test_merge_mart_keeps_dates_absent_from_the_batch(spark, tmp_path):
    wh = layers.Warehouse(spark, str(tmp_path / "wh"))
    days = lambda *rows: spark.createDataFrame(rows, "day string, n long").selectExpr("date(day) as date", "n")
    layers.merge_mart(days(("2026-01-01", 1), ("2026-01-02", 2), ("2026-02-01", 3)), wh, "m")
    merged = layers.merge_mart(days(("2026-01-02", 20), ("2026-01-03", 30)), wh, "m")
    assert sorted((r.date.isoformat(), r.n) for r in merged.collect()) == [
        ("2026-01-01", 1), ("2026-01-02", 20), ("2026-01-03", 30), ("2026-02-01", 3)]


def test_create_layer_table_refuses_loaded_table(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    t = sinks.create_layer_table(df, "test_layer", "first_load", str(tmp_path / "ns"))
    assert t.count() == 1
    with pytest.raises(ValueError):
        sinks.create_layer_table(df, "test_layer", "first_load", str(tmp_path / "ns"))


def test_bridge_refresh_rerun_changes_nothing(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    first = sorted(map(tuple, refresh.bridge_refresh(spark, sf001, wh).collect()))
    raw_count = spark.read.parquet(f"{wh}/raw/bridge_events").count()
    second = sorted(map(tuple, refresh.bridge_refresh(spark, sf001, wh).collect()))
    assert first == second
    assert spark.read.parquet(f"{wh}/raw/bridge_events").count() == raw_count
    distinct = Tables(spark, sf001).bridge_events.dropDuplicates(["transaction_hash", "log_index"]).count()
    assert raw_count == distinct
