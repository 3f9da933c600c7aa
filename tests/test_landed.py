"""Landed page readers on small hand-written pages (made up for the test)."""

import json

import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from flowmart.sources.landed import MalformedPageError, read_cursor_pages, read_entity_pages, read_envelope

ITEM = StructType([StructField("transactionHash_", StringType()), StructField("timestamp_", StringType()),
                   StructField("amount", StringType())])


def _write(path, docs):
    path.write_text("\n".join(d if isinstance(d, str) else json.dumps(d) for d in docs) + "\n")


def test_entity_pages_fail_or_quarantine(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    _write(land / "p1.json", [{"data": {"deposits": [{"transactionHash_": "0xa", "timestamp_": "1", "amount": "5"},
                                                     {"transactionHash_": "0xb", "timestamp_": "2", "amount": " 7"}]}}])
    _write(land / "p2.json", [{"data": {"deposits": [{"transactionHash_": "0xc", "timestamp_": "3", "amount": "1"}]}}])
    rows = read_entity_pages(spark, str(land), "deposits", ITEM, {"transactionHash_": "transaction_hash"})
    got = sorted((r["transaction_hash"], r["amount"], r["_pos"]) for r in rows.collect())
    assert got == [("0xa", "5", 0), ("0xb", " 7", 1), ("0xc", "1", 0)]
    _write(land / "p3.json", ["{not json"])
    _write(land / "p4.json", [{"errors": [{"message": "timeout"}], "data": None}])
    with pytest.raises(MalformedPageError):
        read_entity_pages(spark, str(land), "deposits", ITEM)
    rej = tmp_path / "rejects"
    kept = read_entity_pages(spark, str(land), "deposits", ITEM, on_malformed="quarantine", reject_path=str(rej))
    assert kept.count() == 3
    assert spark.read.json(str(rej)).count() == 2


def test_cursor_pages_flatten(spark, tmp_path):
    item = StructType([StructField("hash", StringType()), StructField("method", StringType()),
                       StructField("block", LongType()),
                       StructField("fee", StructType([StructField("value", StringType())])),
                       StructField("from", StructType([StructField("hash", StringType())]))])
    _write(tmp_path / "e1.json", [{"items": [{"hash": "0x1", "method": "m", "block": 5, "fee": {"value": "10"},
                                              "from": {"hash": "0xf"}}], "next_page_params": {"block_number": "5"}}])
    r = read_cursor_pages(spark, str(tmp_path / "e1.json"), item).first()
    assert (r["hash"], r["fee_value"], r["from_hash"], r["block"]) == ("0x1", "10", "0xf", 5)


def test_envelope_split(spark, tmp_path):
    meta = StructType([StructField("dapp_name", StringType()), StructField("contract_address", StringType())])
    tx = StructType([StructField("transaction_hash", StringType()), StructField("amount", StringType())])
    _write(tmp_path / "d.json", [{"dapp_name": "app", "contract_address": "0xc",
                                  "transactions": [{"transaction_hash": "0x1", "amount": "2"},
                                                   {"transaction_hash": "0x2", "amount": "3"}]}])
    txs, m = read_envelope(spark, str(tmp_path / "d.json"), meta, tx, copy_meta=("dapp_name",))
    assert txs.count() == 2 and set(txs.columns) >= {"dapp_name", "transaction_hash", "amount"}
    assert m.first()["transaction_rows"] == 2


def test_pages_of_another_entity_are_not_rejected(spark, tmp_path):
    # pages made up for the test
    bad = ["{cut", '{"data": {}}', '{"data": {"deposits": null}}']
    _write(tmp_path / "p.json", [{"data": {"deposits": [{"amount": "1"}]}}, {"data": {"withdrawals": [{"amount": "2"}]}}, *bad])
    rows = read_entity_pages(spark, str(tmp_path / "p.json"), "deposits", ITEM, on_malformed="quarantine",
                             reject_path=str(tmp_path / "rejects"))
    assert [r["amount"] for r in rows.collect()] == ["1"]
    assert sorted(r["page"] for r in spark.read.json(str(tmp_path / "rejects")).collect()) == sorted(bad)
