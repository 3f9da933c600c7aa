from decimal import Decimal

import pytest

from compare import assert_same, duck
from flowmart.plans import lending, lending_sql

CASES = [
    (lending.staging_from, lending_sql.LOAN_STAGING_SQL, ["transaction_hash", "log_index"]),
    (lending.liquidations_from, lending_sql.LOAN_LIQUIDATIONS_SQL, ["transaction_hash", "log_index"]),
    (lending.open_positions_from, lending_sql.LOAN_OPEN_POSITIONS_SQL, ["borrower"]),
    (lending.risk_distribution_from, lending_sql.LOAN_RISK_DISTRIBUTION_SQL, ["band"]),
    (lending.system_summary_from, lending_sql.LOAN_SYSTEM_SUMMARY_SQL, None),
    (lending.adjustments_from, lending_sql.LOAN_ADJUSTMENTS_SQL, ["transaction_hash", "log_index", "type"]),
    (lending.borrow_daily_from, lending_sql.BORROW_DAILY_SQL, ["date"]),
    (lending.daily_from, lending_sql.LOAN_DAILY_SQL, ["date"]),
    (lending.borrow_weekly_from, lending_sql.BORROW_WEEKLY_SQL, ["week_start"]),
    (lending.borrow_summary_from, lending_sql.BORROW_SUMMARY_SQL, None),
    (lending.borrow_size_bins_from, lending_sql.BORROW_SIZE_BINS_SQL, ["band"]),
    (lending.edits_from, lending_sql.LOAN_EDITS_SQL, ["transaction_hash", "log_index", "open_hash", "open_log_index"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_lending_matches_reference_sql(spark, sf01, fn, sql, key):
    assert_same(fn(spark, sf01), duck(sf01), sql, key)


def test_loan_fees_by_operation(spark):
    # made-up loan states: an opening, a refinance, a close (no fee) and an opening with no principal
    rows = [("0x1", 0, "2025-01-01", "a", 0, Decimal("1000"), Decimal("0")),
            ("0x2", 0, "2025-01-02", "a", 3, Decimal("1000"), Decimal("50")),
            ("0x3", 0, "2025-01-03", "a", 1, Decimal("0"), Decimal("0")),
            ("0x4", 1, "2025-01-03", "b", 0, None, None)]
    loans = spark.createDataFrame(
        rows, "transaction_hash string, log_index long, date string, borrower string, operation int, "
              "principal decimal(38,18), interest decimal(38,18)")
    got = {r["transaction_hash"]: r for r in lending.loan_fees(loans, issuance_rate=0.01, refinance_pct=20.0,
                                                              gas_compensation=200.0).collect()}
    assert set(got) == {"0x1", "0x2", "0x4"}
    assert got["0x1"]["fee_kind"] == "issuance" and got["0x1"]["fee"] == pytest.approx(10.0)
    assert got["0x2"]["fee_kind"] == "refinance" and got["0x2"]["fee"] == pytest.approx(850 * 0.01 * 0.2)
    assert got["0x4"]["fee"] is None
