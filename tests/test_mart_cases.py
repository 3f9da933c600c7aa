"""Mart rules on small hand-built raw tables. Addresses, symbols and prices are
invented for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmart import schemas
from flowmart.plans import bridge, lending, peg, transfers
from flowmart.plans.dims import pool_dimension, token_dimension

Z = "0x0000000000000000000000000000000000000000"
E18 = "000000000000000000"


@pytest.fixture(scope="module")
def tokens(spark):
    reg = spark.createDataFrame([
        ("0xaaa1", "DOL", None, "stablecoin", None, 18, True),
        ("0xaaa2", "USDX", None, "stablecoin", "usdx", 6, False),
        ("0xaaa3", "bUSDX", "USDX", "stablecoin", "usdx", 6, False),
        ("0xaaa4", "COIN", None, "btc", "coin", 8, False),
        ("0xaaa5", "SHR", None, "vault_share", None, 18, True),
    ], schemas.TOKEN_REGISTRY)
    quotes = spark.createDataFrame([
        ("usdx", 1.0, dt.datetime(2026, 1, 1)), ("usdx", 0.5, dt.datetime(2025, 1, 1)),
        ("coin", 100.0, dt.datetime(2026, 1, 1)), ("coin", None, dt.datetime(2026, 2, 1)),
    ], schemas.PRICE_QUOTES)
    return reg, quotes


def test_bridge_dedup_units_and_unknown_tokens(spark, tokens):
    reg, quotes = tokens
    t0 = 1767225600  # 2026-01-01 00:00:00 UTC
    ev = spark.createDataFrame([
        ("0xh1", 1, 10, t0, "AssetsLocked", "0xAAA4", "150000000", None, " 0xW1 ", None, dt.datetime(2026, 1, 1)),
        ("0xh1", 1, 10, t0, "AssetsLocked", "0xAAA4", "150000000", None, " 0xW1 ", None, dt.datetime(2026, 1, 1)),
        ("0xh2", 0, 11, (t0 + 86400) * 1000, "AssetsUnlocked", "0xaaa3", "2000000", "0xW1", "0xW2", "1",
         dt.datetime(2026, 1, 2)),
        ("0xh3", 0, 12, (t0 + 86400) * 1_000_000, "AssetsLocked", "0xbeef", "5" + E18, None, "0xw3", None,
         dt.datetime(2026, 1, 2)),
        ("0xh4", 0, 13, t0 + 2 * 86400, "AssetsLocked", "0xaaa1", " -5 ", None, None, None, dt.datetime(2026, 1, 3)),
        ("0xh5", 0, 14, t0, "SomethingElse", "0xaaa1", "1", None, "0xw9", None, dt.datetime(2026, 1, 1)),
    ], schemas.BRIDGE_EVENTS)
    staged = bridge.stage(ev, token_dimension(reg, quotes))
    rows = {r["transaction_hash"]: r for r in bridge.staging_table(staged).collect()}
    assert set(rows) == {"0xh1", "0xh2", "0xh3", "0xh4"}
    assert rows["0xh1"]["amount_usd"] == pytest.approx(150.0) and rows["0xh1"]["depositor"] == "0xw1"
    assert rows["0xh2"]["symbol"] == "USDX" and rows["0xh2"]["chain_name"] == "bitcoin"
    assert rows["0xh2"]["date"] == dt.date(2026, 1, 2) and rows["0xh3"]["date"] == dt.date(2026, 1, 2)
    assert rows["0xh3"]["symbol"] == "0xbeef" and rows["0xh3"]["amount_usd"] is None
    assert rows["0xh4"]["amount"] is None
    daily = {r["date"]: r for r in bridge.daily_overall(staged).collect()}
    assert daily[dt.date(2026, 1, 2)]["withdrawals_usd"] == pytest.approx(2.0)
    assert daily[dt.date(2026, 1, 2)]["deposits_usd"] == 0.0  # unpriced adds 0
    assert daily[dt.date(2026, 1, 3)]["tvl_usd"] == pytest.approx(148.0)
    assert daily[dt.date(2026, 1, 1)]["deposit_count"] == 1
    assert daily[dt.date(2026, 1, 3)]["deposit_users"] == 0   # a null wallet is not a wallet


def test_open_positions_exclude_closed_and_ever_liquidated(spark, tokens):
    reg, quotes = tokens
    reg = reg.union(spark.createDataFrame([("0xbbb1", "BTC", None, "btc", "coin", 18, False)], schemas.TOKEN_REGISTRY))
    price = lending.collateral_price(token_dimension(reg, quotes))
    t0 = 1767225600
    upd = spark.createDataFrame([
        ("0xa", 1, 1, t0, "0xB1", "1000" + E18, "1" + E18, "0", "0", "0", dt.datetime(2026, 1, 1)),
        ("0xb", 1, 2, t0 + 10, "0xb1", "1500" + E18, "2" + E18, "0", "0", "2", dt.datetime(2026, 1, 1)),
        ("0xc", 1, 1, t0, "0xb2", "1000" + E18, "1" + E18, "0", "0", "0", dt.datetime(2026, 1, 1)),
        ("0xd", 1, 3, t0 + 20, "0xb2", "0", "0", "0", "0", "1", dt.datetime(2026, 1, 1)),
        ("0xe", 1, 1, t0, "0xb3", "1000" + E18, "1" + E18, "0", "0", "0", dt.datetime(2026, 1, 1)),
        ("0xf", 1, 9, t0 + 99, "0xb3", "500" + E18, "1" + E18, "0", "0", "0", dt.datetime(2026, 1, 2)),
        ("0xg", 1, 1, t0, "0xb4", "0", "0", "0", "0", "0", dt.datetime(2026, 1, 1)),
        ("0xh", 1, 1, t0, "0xb5", "7", "7", "0", "0", "9", dt.datetime(2026, 1, 1)),
    ], schemas.TROVE_UPDATES)
    liq = spark.createDataFrame([("0xl", 0, 5, t0 + 50, "0xB3", "1", "1", "1", "0")], schemas.TROVE_LIQUIDATIONS)
    loans = lending.stage_loans(upd, price)
    pos = {r["borrower"]: r for r in lending.open_positions(loans, lending.stage_liquidations(liq)).collect()}
    assert set(pos) == {"0xb1", "0xb4"}   # 0xb2 closed; 0xb3 liquidated then reopened; 0xb5 has code 9
    assert pos["0xb1"]["coll_ratio"] == pytest.approx(200.0 / 1500.0)
    assert pos["0xb1"]["risk"] == "Critical"
    assert pos["0xb4"]["coll_ratio"] == 0.0  # both zero
    dist = {r["band"]: r["loans"] for r in lending.risk_distribution(
        lending.open_positions(loans, lending.stage_liquidations(liq))).collect()}
    assert dist == {"Critical": 2, "High": 0, "Medium": 0, "Low": 0}


def test_adjustments_compare_with_first_adjustment(spark, tokens):
    reg, quotes = tokens
    price = spark.createDataFrame([(100.0,)], "btc_usd double")
    t0 = 1767225600
    upd = spark.createDataFrame([
        ("0xa", 1, 1, t0, "0xb1", "100", "100", "0", "0", "2", dt.datetime(2026, 1, 1)),
        ("0xb", 1, 2, t0 + 1, "0xb1", "200", "50", "0", "0", "2", dt.datetime(2026, 1, 1)),
        ("0xc", 1, 3, t0 + 2, "0xb1", "100", "100", "0", "0", "2", dt.datetime(2026, 1, 1)),
    ], schemas.TROVE_UPDATES)
    liq = spark.createDataFrame([], schemas.TROVE_LIQUIDATIONS)
    out = lending.adjustments(lending.stage_loans(upd, price), lending.stage_liquidations(liq))
    assert sorted((r["transaction_hash"], r["type"]) for r in out.collect()) == [("0xb", 1), ("0xb", 3)]


def test_peg_prices_use_scaled_reserves_and_skip_empty(spark, tokens):
    reg, quotes = tokens
    pools = spark.createDataFrame([("0xq1", "bUSDX/DOL", "q", "bUSDX", "DOL"),
                                   ("0xq2", "DOL/SHR", "v", "DOL", "SHR")], schemas.POOL_REGISTRY)
    dp = peg.dollar_pools(pool_dimension(pools, reg, quotes), dollar_tokens=["USDX"])
    assert [r["pool"] for r in dp.collect()] == ["bUSDX/DOL"]
    t0 = 1767225600
    syncs = spark.createDataFrame([
        ("0xs1", 0, 1, t0, "0xQ1", "1010000", "1" + E18, dt.datetime(2026, 1, 1)),
        ("0xs2", 0, 2, t0, "0xq1", "0", "1" + E18, dt.datetime(2026, 1, 1)),
        ("0xs3", 0, 3, t0, "0xq2", "1" + E18, "1" + E18, dt.datetime(2026, 1, 1)),
    ], schemas.RESERVE_SYNCS)
    p = peg.price_updates(syncs, dp).collect()
    assert len(p) == 1 and p[0]["price"] == pytest.approx(1.01) and p[0]["deviation"] == pytest.approx(1.0)
    alerts = peg.alert_columns(peg.price_updates(syncs, dp)).first()
    assert alerts["level"] == "green" and alerts["alert"] is False


def test_supply_and_vault_classification(spark, tokens):
    reg, quotes = tokens
    t0 = 1767225600
    tr = spark.createDataFrame([
        ("0x1", 0, 1, t0, "0xaaa1", Z, "0xM1", "5" + E18, dt.datetime(2026, 1, 1)),
        ("0x2", 0, 2, t0, "0xaaa1", "0xm1", Z, "2" + E18, dt.datetime(2026, 1, 1)),
        ("0x3", 0, 3, t0, "0xaaa1", "0xm1", "0xm2", "bad", dt.datetime(2026, 1, 1)),
        ("0x4", 0, 4, t0, "0xAAA5", Z, Z, "1" + E18, dt.datetime(2026, 1, 1)),
        ("0x5", 0, 5, t0, "0xaaa5", Z, "0xv1", "3" + E18, dt.datetime(2026, 1, 1)),
    ], schemas.TOKEN_TRANSFERS)
    st = transfers.stage(tr, token_dimension(reg, quotes))
    s = transfers.supply_daily(st).first()
    assert (s["mint_count"], s["burn_count"], s["minters"], s["burners"]) == (1, 1, 1, 1)
    assert float(s["net_supply"]) == 3.0
    v = transfers.vault_summary(st).first()
    assert (v["deposit_count"], v["withdrawal_count"]) == (1, 1)
    assert float(v["tvl"]) == 2.0
