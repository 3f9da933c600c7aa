"""Marketplace and account jobs; see ``refresh`` for their conventions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import signed_amount
from flowmart.jobs.layers import MARTS, STAGING, Warehouse, land_raw, write_table
from flowmart.plans import market
from flowmart.sources.tables import Tables

#: Raw table of each kind of marketplace log.
RAW_TABLES = {"donation": "donations", "purchase": "orders"}
UNLABELLED = "unknown"


def market_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land donations and orders, each log once, label what they paid for, and publish volume,
    gas fees and participation per item."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "market")
    landed = [land_raw(t.market_events.where(F.col("kind") == kind), wh, table) for kind, table in RAW_TABLES.items()]
    labelled = market.with_label(reduce(DataFrame.unionByName, landed), t.market_items).withColumns({
        "item": F.coalesce("item", F.lit(UNLABELLED)), "wallet": F.lower("wallet"), "value": signed_amount("amount", market.DECIMALS)})
    labelled = write_table(labelled, wh, STAGING, "market_transactions")
    return write_table(market.item_mart(labelled, t.tx_records), wh, MARTS, "market_items")


def account_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None, since: str = "2025-05-28") -> DataFrame:
    """Stage the accounts updated since a date, by default the launch, and export the bitcoin
    addresses among them as text with a header. Returns the staged accounts."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "accounts")
    with_address = market.entity(t.app_records, "account").agg(F.count("address").alias("accounts_with_address"))
    write_table(with_address, wh, STAGING, "account_load_report")
    staged = write_table(market.accounts(t.app_records, since), wh, STAGING, "accounts")
    exported = staged.where("bitcoin").select("address")
    exported.write.mode("overwrite").option("header", True).csv(wh.path(MARTS, "bitcoin_addresses"))
    return staged
