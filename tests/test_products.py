"""Marts and jobs over several products, against reference SQL and on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same, duck

from flowmart import schemas
from flowmart.jobs import market as market_jobs
from flowmart.jobs import products
from flowmart.plans import bridge, bridge_sql, market_sql, wallets, wallets_sql

CASES = [
    (products.kpi_refresh, wallets_sql.KPI_DAILY_SQL, ["date"]),
    (products.wallet_profile_refresh, wallets_sql.WALLET_PROFILE_SQL, ["wallet"]),
    (products.cohort_refresh, wallets_sql.WALLET_COHORTS_SQL, ["cohort", "weeks_since"]),
    (market_jobs.market_refresh, market_sql.MARKET_ITEMS_SQL, ["kind", "item"]),
    (bridge.token_flows_weekly_from, bridge_sql.BRIDGE_TOKEN_FLOWS_WEEKLY_SQL, ["symbol", "week_end"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_reference_sql(spark, sf01, fn, sql, key):
    assert_same(fn(spark, sf01), duck(sf01), sql, key)


def activities(spark, *rows):
    """Made-up activities: wallet, day of January 2026, and the log's number."""
    return spark.createDataFrame([("bridge", str(log), "0", wallet, dt.date(2026, 1, day)) for wallet, day, log in rows],
                                 "product string, key0 string, key1 string, wallet string, date date")


def test_users_are_new_once_and_never_leave(spark):
    logs = activities(spark, ("a", 1, 1), ("a", 1, 1), ("b", 1, 2), ("a", 3, 3), ("c", 5, 4), ("a", 5, 5))
    found = [(r.date.day, r.active_users, r.total_users) for r in wallets.daily_users(logs).orderBy("date").collect()]
    assert found == [(1, 2, 2), (3, 1, 2), (5, 2, 3)]


def test_cohorts_hold_quiet_weeks(spark):
    # 2026-01-04, 11, 18 and 25 are Sundays
    logs = activities(spark, ("a", 1, 1), ("b", 4, 2), ("a", 13, 3), ("c", 12, 4), ("c", 25, 5))
    found = {(r.cohort.day, r.weeks_since): (r.cohort_size, r.active, r.retention) for r in wallets.cohorts(wallets.first_weeks(logs)).collect()}
    assert found == {(4, 0): (2, 2, 1.0), (4, 1): (2, 0, 0.0), (4, 2): (2, 1, 0.5), (4, 3): (2, 0, 0.0),
                     (18, 0): (1, 1, 1.0), (18, 1): (1, 1, 1.0)}


def test_market_rerun_changes_nothing(spark, tmp_path):
    rows = {
        "market_events": [("0x1", 0, 1, 1767225600, "donation", "0xAB", "1500000000000000001", "0xW"),
                          ("0x1", 0, 1, 1767225600, "donation", "0xAB", "1500000000000000001", "0xW"),
                          ("0x1", 1, 1, 1767225600, "donation", "0xab", "-1", "0xw"),
                          ("0x2", 0, 2, 1767225600000, "purchase", "cap", "broken", "0xv")],
        "market_items": [("0xab", "School")],
        "tx_records": [tuple({"transaction_hash": "0x1", "source": "explorer", "fee": ("2000000000000000000",)}.get(n)
                             for n in schemas.TX_RECORDS.names)] * 2,
    }
    for table, values in rows.items():
        spark.createDataFrame(values, schemas.RAW[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    expected = {("donation", "School", 2, 1, Decimal("1.5"), Decimal(2), 0.5), ("purchase", "unknown", 1, 1, Decimal(0), Decimal(0), 0.5)}
    for _ in range(2):
        assert set(map(tuple, market_jobs.market_refresh(spark, str(tmp_path), f"{tmp_path}/warehouse").collect())) == expected
    assert spark.read.parquet(f"{tmp_path}/warehouse/raw/donations").count() == 2
