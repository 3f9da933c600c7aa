"""Streams over landed files equal the batch marts after restarts, replayed
files and late rows."""

import pyspark.sql.functions as F
import pytest

from flowmart import schemas
from flowmart.plans import bridge, peg
from flowmart.plans.dims import token_dimension
from flowmart.sources.tables import Tables
from flowmart.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark, sf01, tmp_path_factory):
    """Bridge logs split into landing files by arrival month; a replay of the first
    file and the rows that arrived late land after the first run."""
    t = Tables(spark, sf01)
    ev = t.bridge_events.withColumn("_m", F.date_format("landed_at", "yyyy-MM"))
    months = sorted(r["_m"] for r in ev.select("_m").distinct().collect())
    first, second = months[: len(months) // 2], months[len(months) // 2:]
    root = tmp_path_factory.mktemp("landing")
    for i, m in enumerate(first):
        ev.where(F.col("_m") == m).drop("_m").coalesce(1).write.parquet(str(root / f"part_a{i:02d}"))
    later = []
    for i, m in enumerate(second):
        later.append((str(root / f"part_b{i:02d}"), ev.where(F.col("_m") == m).drop("_m")))
    later.append((str(root / "replay"), ev.where(F.col("_m") == first[0]).drop("_m")))
    return root, later


def _files(root):
    return f"{root}/*"


def test_ingest_restart_replay_equals_distinct(spark, sf01, landed, tmp_path):
    root, later = landed
    spark.conf.set("spark.sql.streaming.schemaInference", "false")
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    jobs.ingest(spark, f"{root}", raw, ckpt, max_files_per_trigger=2, file_glob="*.parquet")
    for path, df in later:
        df.coalesce(1).write.parquet(path)
    out = jobs.ingest(spark, f"{root}", raw, ckpt, max_files_per_trigger=3, file_glob="*.parquet")
    expected = Tables(spark, sf01).bridge_events.dropDuplicates(["transaction_hash", "log_index"])
    cols = jobs.RAW_COLUMNS
    assert out.count() == expected.count()
    assert out.select(*cols).exceptAll(expected.select(*cols)).count() == 0


def test_stream_daily_equals_batch(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    tokens = token_dimension(t.token_registry, t.price_quotes)
    land = tmp_path / "land"
    ev = t.bridge_events
    # late rows: the newest half of arrival time lands first, the older half after a restart
    mid = ev.agg(F.percentile(F.unix_micros("landed_at"), 0.5)).first()[0]
    ev.where(F.unix_micros("landed_at") > mid).write.parquet(str(land / "a"))
    root, ckpt = str(tmp_path / "mart"), str(tmp_path / "ckpt")
    jobs.bridge_daily(spark, str(land), tokens, root, ckpt, file_glob="*.parquet")
    ev.where(F.unix_micros("landed_at") <= mid).write.parquet(str(land / "b"))
    ev.limit(50).write.parquet(str(land / "c"))
    got = jobs.bridge_daily(spark, str(land), tokens, root, ckpt, file_glob="*.parquet")
    want = bridge.daily_flows(bridge.staged_from(spark, sf01))
    g = {r["date"]: r for r in got.collect()}
    w = {r["date"]: r for r in want.collect()}
    assert g.keys() == w.keys()
    for d, row in w.items():
        for c in ("deposits_usd", "withdrawals_usd", "net_flow_usd", "tvl_usd"):
            assert g[d][c] == pytest.approx(row[c], rel=1e-9, abs=1e-6)


def test_peg_alerts_stream_equals_batch(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    land = tmp_path / "land"
    t.reserve_syncs.write.parquet(str(land / "a"))
    t.reserve_syncs.limit(100).write.parquet(str(land / "replay"))
    dp = peg.dollar_pools_from(spark, sf01)
    out = jobs.peg_alerts(spark, str(land), dp, str(tmp_path / "sink"), str(tmp_path / "ck"), file_glob="*.parquet")
    want = peg.alert_columns(peg.prices_from(spark, sf01))
    assert out.count() == want.count()
    key = ["transaction_hash", "log_index", "level", "alert"]
    assert out.select(*key).exceptAll(want.select(*key)).count() == 0
    levels = {r["level"] for r in out.select("level").distinct().collect()}
    assert levels <= {"green", "yellow", "red"}
