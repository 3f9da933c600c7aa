"""Loan book, revenue, provider, holder and slippage marts against reference SQL, and the
operators behind them on small made-up rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from flowmart.jobs import dapps
from flowmart.operators import windows as win
from flowmart.operators.joins import asof_join
from flowmart.plans import holders


def test_asof_join_takes_the_newest_row_before(spark):
    rng = random.Random(2)
    left = [(rng.choice("abc"), rng.randrange(60), i) for i in range(80)] + [("only left", 5, 99)]
    right = [(rng.choice("abd"), rng.randrange(60), i % 7, i) for i in range(60)]
    found = asof_join(spark.createDataFrame(left, "key string, at long, row int"),
                      spark.createDataFrame(right, "key string, at long, place int, value int"), ["key"], "at", ["place", "value"], "before", 10)
    expected = {row: max(((t, p, v) for k, t, p, v in right if k == key and t < at), default=None) for key, at, row in left}
    assert {r.row: r.before and tuple(r.before) for r in found.collect()} == expected


def test_windows_over_blocks_equal_one_window(spark):
    values = [random.Random(4).random() for _ in range(95)]
    blocks = win.overlapping_blocks(spark.createDataFrame(list(enumerate(values)), "at long, value double"), ["at"], 9, 12)
    rolled = blocks.withColumn("deviation", win.rolling_stddev_strict("value", 10, "_at", "_block")).where("not _before")
    found = {r["at"]: r.deviation for r in rolled.collect()}
    assert len(found) == 95
    for at, deviation in found.items():
        assert deviation == (pytest.approx(statistics.stdev(values[at - 9:at + 1])) if at >= 9 else None)


def test_largest_balances_of_each_day(spark):
    rng, start = random.Random(5), dt.date(2026, 1, 1)
    spans = []
    for wallet in range(60):
        days = sorted(rng.sample(range(70), rng.randint(1, 5)))
        spans += [("t", f"w{wallet}", start + dt.timedelta(a), b and start + dt.timedelta(b), Decimal(rng.randint(1, 1000)))
                  for a, b in zip(days, [*days[1:], None], strict=True)]
    days = spark.createDataFrame([("t", start + dt.timedelta(d)) for d in range(70)], "token string, date date")
    held = spark.createDataFrame(spans, "token string, wallet string, date date, until date, balance decimal(38,18)")
    found = {r.date: r.largest for r in holders.largest_balances(held, days).collect()}
    for day in range(70):
        date = start + dt.timedelta(day)
        open_ = sorted((b for _, _, a, until, b in spans if a <= date and (until is None or date < until)), reverse=True)
        assert found.get(date, 0) == sum(open_[:10])


def test_documents_without_transactions_are_set_aside(spark, tmp_path):
    log = '{"transaction_hash": "0x1", "log_index": 0, "timestamp": 1767225600, "amount": "5", "transaction_type": " Pay ", "from": "A", "to": null}'
    lines = [f'{{"dapp_name": "x", "transactions": [{log}]}}', f'{{"dapp_name": "x", "more": 1, "transactions": [{log}]}}',
             '{"dapp_name": "y"}', '{"dapp_name": "z", "transactions": []}', '{"dapp_name": "x", "transac']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_path}/documents")
    found = dapps.dapp_refresh(spark, f"{tmp_path}/documents", f"{tmp_path}/warehouse").collect()
    assert [tuple(r) for r in found] == [("x", dt.date(2026, 1, 1), "pay", 1, 5.0, 5.0, 5.0, 1, 0)]
    assert spark.read.parquet(f"{tmp_path}/warehouse/staging/rejected_documents").count() == 3
    assert spark.read.parquet(f"{tmp_path}/warehouse/staging/documents").count() == 2
