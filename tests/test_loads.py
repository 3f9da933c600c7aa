"""Loads that check, merge and fail as they should, on small made-up rows."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from flowmart import schemas
from flowmart.jobs import refresh
from flowmart.plans.dims import price_snapshot
from flowmart.sources.sinks import DuplicateKeyError, merge_into_buckets


def files(path: Path) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_merge_writes_only_buckets_with_changes(spark, tmp_path):
    path = tmp_path / "table"
    rows = lambda *values: spark.createDataFrame(list(values), "key string, value long")
    merge_into_buckets(rows(*[(f"k{i}", i) for i in range(200)]), str(path), "key", buckets=16)
    first = files(path)
    merge_into_buckets(rows(*[(f"k{i}", i) for i in range(50)]), str(path), "key")
    assert files(path) == first
    merged = merge_into_buckets(rows(("k7", -7), ("k8", 8), ("new", 1)), str(path), "key")
    assert {r.key: r.value for r in merged.collect()} == {**{f"k{i}": i for i in range(200)}, "k7": -7, "new": 1}
    assert len(first.keys() - files(path).keys()) in (1, 2)
    with pytest.raises(DuplicateKeyError):
        merge_into_buckets(rows(("k1", 1), ("k1", 2)), str(path), "key")


def test_empty_price_snapshot_is_an_error(spark):
    quotes = lambda *rows: spark.createDataFrame(list(rows), schemas.PRICE_QUOTES)
    day = dt.datetime(2026, 1, 1)
    assert price_snapshot(quotes(("a", 1.0, day), ("b", None, day))).collect() == [("a", 1.0)]
    with pytest.raises(PySparkException, match="snapshot is empty"):
        price_snapshot(quotes(("b", None, day), ("c", float("nan"), day))).collect()


def test_bridge_load_is_checked_while_it_is_written(spark, sf01, tmp_path):
    refresh.bridge_refresh(spark, sf01, str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/staging/bridge_load_report").first()
    events = spark.read.parquet(f"{sf01}/bridge_events.parquet")
    bad = events.where("not coalesce(regexp_replace(amount, '^\\\\s+|\\\\s+$', '') rlike '^[0-9]{1,38}$', false)")
    assert (report.rows, report.bad_amounts, report.bad_times) == (events.count(), bad.count(), 0)
