"""Application marts on hand-built transaction rows."""

import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from flowmart.plans import dapps

SCHEMA = StructType([StructField(n, StringType(), True) for n in (
    "transaction_hash", "timestamp", "amount", "fee", "transaction_type", "from", "to")])


@pytest.fixture(scope="module")
def txs(spark):
    # made-up transactions, with unreadable amounts, missing fees, mixed-case
    # types, an undated row and a repeated hash
    rows = [
        ("0x1", "2025-01-01T10:00:00Z", "10", "1", " Deposit", "a", "b"),
        ("0x2", "2025-01-01T11:00:00Z", "30", None, "deposit", "a", "c"),
        ("0x3", "2025-01-01T12:00:00Z", "NaN", "x", "DEPOSIT", "d", None),
        ("0x4", "2025-01-01T13:00:00Z", "5", "2", "withdrawal", "b", "a"),
        ("0x5", "2025-01-02T09:00:00Z", " 7 ", "", "deposit", "e", "f"),
        ("0x5", "2025-01-02T09:00:00Z", "7", "0.5", "deposit", "e", "f"),
        ("0x6", "not a time", "100", "1", "deposit", "g", "h"),
        (None, "2025-01-02T10:00:00Z", "1", None, None, None, None),
    ]
    return dapps.staging(spark.createDataFrame(rows, SCHEMA))


def test_staging_types_values(txs):
    r = {(x["transaction_hash"], x["amount"]): x for x in txs.collect()}
    assert r[("0x1", 10.0)]["transaction_type"] == "deposit"
    assert r[("0x1", 10.0)]["day_of_week"] == "Wednesday"
    assert r[("0x2", 30.0)]["fee"] == 0.0
    assert r[("0x3", None)]["fee"] == 0.0
    assert r[("0x6", 100.0)]["date"] is None


def test_daily_pivot(txs):
    d = {r["date"]: r for r in dapps.daily(txs).collect()}
    assert set(d) == {dt.date(2025, 1, 1), dt.date(2025, 1, 2)}
    day1 = d[dt.date(2025, 1, 1)]
    assert day1["transaction_count_deposit"] == 3 and day1["total_amount_deposit"] == 40.0
    assert day1["median_amount_deposit"] == 20.0 and day1["unique_senders_deposit"] == 2
    assert day1["unique_receivers_deposit"] == 2
    assert day1["transaction_count_withdrawal"] == 1 and day1["total_fees_all"] == 3.0
    assert day1["total_transactions_all"] == 4 and day1["total_volume_all"] == 45.0
    day2 = d[dt.date(2025, 1, 2)]
    assert day2["transaction_count_withdrawal"] == 0 and day2["median_amount_withdrawal"] is None
    assert day2["transaction_count_deposit"] == 2 and day2["total_fees_deposit"] == 0.5


def test_summary(txs):
    s = dapps.summary(txs).first()
    assert s["transactions"] == 8 and s["total_volume"] == 160.0 and s["total_fees"] == 4.5
    assert s["unique_addresses"] == 8
