"""Marketplace, gas fee and exact net flow figures on small made-up rows."""

import datetime as dt
from decimal import Decimal

from flowmart import schemas
from flowmart.jobs import market as market_jobs
from flowmart.plans import bridge, market
from flowmart.plans.dims import token_dimension

T0 = 1767225600  # 2026-01-01 00:00:00 UTC


def test_transactions_are_labelled_and_counted_once(spark):
    row = ("0xa", 1, 5, T0, "donation", "0xAB", "1500000000000000000", "0xW")
    events = spark.createDataFrame([row, row, ("0xb", 0, 6, T0 * 1000, "purchase", "cap", "bad", "0xw")], schemas.MARKET_EVENTS)
    listed = market.transactions(events, spark.createDataFrame([("0xab", "School")], schemas.MARKET_ITEMS))
    found = {r.transaction_hash: r for r in listed.collect()}
    assert (found["0xa"].item, found["0xa"].amount, found["0xa"].date) == ("School", 1, dt.date(2026, 1, 1))
    assert (found["0xb"].item, found["0xb"].amount, found["0xb"].date) == (None, None, dt.date(2026, 1, 1))
    total = market.market_summary(listed).first()
    assert (total.transactions, total.amount, total.wallets, total["items"]) == (2, 1, 1, ["School"])


def record(schema=schemas.TX_RECORDS, **values) -> tuple:
    return tuple(values.get(n) for n in schema.names)


def test_contract_calls_and_their_summaries(spark):
    call = lambda key, method, fee, item: record(
        transaction_hash=key, source="explorer", contract_name="Store", method=method, fee=fee, called_at=f"2026-01-0{key}T10:00:00Z",
        decoded_input=item and ([("id", item)],))
    rows = [call("1", "orderWithPermit", ("1234567890123456789",), "CAP"), call("1", "orderWithPermit", ("1234567890123456789",), "CAP"),
            call("2", "donateWithPermit", None, "0xno"), call("3", None, ("3",), None), call("4", "approve", ("4",), "cap")]
    calls = market.contract_calls(spark.createDataFrame(rows, schemas.TX_RECORDS), spark.createDataFrame([("cap", "Cap")], schemas.MARKET_ITEMS))
    assert {(r.transaction_hash, r.method, r.kind, r["item"], r.fee) for r in calls.collect()} == {
        ("1", "orderWithPermit", "purchase", "Cap", Decimal("1.2345678901")), ("2", "donateWithPermit", "donation", None, 0),
        ("3", "transfer", None, None, 0), ("4", "approve", None, None, 0)}
    total = {r.method: r for r in market.contract_call_summary(calls).collect() if r.level != "contract"}
    assert (total[None].calls, total[None].contracts, total[None].methods, total["approve"].calls) == (4, 1, 4, 1)
    assert (total[None].first_call.day, total[None].last_call.day, total[None].fee) == (1, 4, Decimal("1.2345678901"))
    fees = {r.method: (r.calls, r.mean_fee, r.total_fee) for r in market.fees_by_method(calls).collect()}
    assert fees["orderWithPermit"] == (1, 1234567890123456789, 1234567890123456789) and fees["donateWithPermit"] == (0, None, None)


def test_accounts_registrations_and_partners(spark, tmp_path):
    schema = schemas.APP_RECORDS
    rows = [record(schema, record_id=1, entity="account", address="BC1q", auth_user_id="u", created_at="2025-05-01", updated_at="2025-06-01T00:00:00Z"),
            record(schema, record_id=2, entity="account", address="bc1x", created_at="2025-05-01", updated_at="2025-06-01T00:00:00Z"),
            record(schema, record_id=3, entity="account", address="0xb", auth_user_id="v", created_at="2025-05-01", updated_at="2025-05-01T00:00:00Z"),
            record(schema, record_id=4, entity="account", address="0xc", auth_user_id="w", created_at="2025-05-01", updated_at="2025-05-28T00:00:00.5+00:00"),
            *[record(schema, record_id=10 + i, entity="registration", address=a, token_preference=p, created_at="2025-01-01", updated_at=u)
              for i, (a, p, u) in enumerate([("a", "liquid", "2025-06-20T10:00:00Z"), ("b", "locked", "2025-06-13T10:00:00Z"),
                                             ("c", None, "2025-06-12T10:00:00Z"), (None, "liquid", "2025-06-21T10:00:00Z")])],
            record(schema, record_id=20, entity="partner", uuid="p", withdrawal_addresses=("ln", None), last_accepted_terms="2025-06-01T10:00:00.25Z",
                   created_at="2025-01-01T00:00:00Z", updated_at="2025-01-02T00:00:00Z")]
    records = spark.createDataFrame(rows, schema)
    records.write.parquet(f"{tmp_path}/app_records.parquet")
    staged = market_jobs.account_refresh(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert {(r.record_id, r.address, r.bitcoin) for r in staged.collect()} == {(1, "bc1q", True), (4, "0xc", False)}
    assert [r.address for r in spark.read.option("header", True).csv(f"{tmp_path}/warehouse/marts/bitcoin_addresses").collect()] == ["bc1q"]
    found = {r.period: tuple(r)[1:] for r in market.registration_summary(records).collect()}
    assert found == {"today": (1, 1, 0, 1.0, 0.0), "7_days": (2, 1, 1, 0.5, 0.5), "all_time": (3, 1, 1, 1 / 3, 1 / 3)}
    partner = market.partner_users(records).first()
    assert (partner.uuid, partner.lightning_address, partner.chain_status, partner.last_accepted_terms) == ("p", "ln", None, dt.date(2025, 6, 1))


def test_gas_fee_beyond_64_bits(spark):
    rows = [record(transaction_hash="0x1", source="receipt", gas_used=10**6, called_at="2026-01-01T00:00:00Z"),
            record(transaction_hash="0x1", source="chain", gas_price=10**17),
            record(transaction_hash="0x2", source="receipt", gas_used=5)]
    found = market.gas_fees(spark.createDataFrame(rows, schemas.TX_RECORDS)).collect()
    assert [(r.transaction_hash, r.fee, r.fee_native) for r in found] == [("0x1", Decimal(10**23), Decimal(10**5))]


def test_net_flow_keeps_the_last_decimal(spark):
    tokens = spark.createDataFrame([("0xa", "DOL", None, "stablecoin", None, 18, True)], schemas.TOKEN_REGISTRY)
    arrived = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame([("0x1", 0, 1, T0, "AssetsLocked", "0xa", "1", None, "0xw", None, arrived),
                                    ("0x2", 0, 1, T0, "AssetsUnlocked", "0xa", "4", "0xw", "0xw", "0", arrived)], schemas.BRIDGE_EVENTS)
    staged = bridge.stage(events, token_dimension(tokens, spark.createDataFrame([("x", 1.0, arrived)], schemas.PRICE_QUOTES)))
    row = bridge.daily_by_token(staged).first()
    assert row.net_flow_native == row.tvl_native == Decimal("-0.000000000000000003")
