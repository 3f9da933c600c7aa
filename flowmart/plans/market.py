"""Marketplace, contract call, gas fee and application marts.

Logs are counted once by their key, transaction records once by source and hash, and
application records once by id. Labels and other small tables are broadcast after a size
check; everything else is one scan and at most one grouped shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import AMOUNT_TYPE, scale_amount, signed_amount
from flowmart.functions.ratios import safe_ratio
from flowmart.functions.structs import extract_nested
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date, parse_iso_date
from flowmart.operators.joins import bounded_broadcast
from flowmart.schemas import LOG_KEY
from flowmart.sources.tables import read_table

#: Decimals of the pegged token and of the native gas token.
DECIMALS = 18
#: Contract methods by which an item is bought or supported.
PURCHASE_METHOD, DONATION_METHOD = "orderWithPermit", "donateWithPermit"


def with_label(df: DataFrame, items: DataFrame) -> DataFrame:
    """``df`` with the label ``item`` of its ``item_key``, whatever its case; null if it has none."""
    labels = items.select(normalize_address("item_key").alias("item_key"), "item")
    return df.withColumn("item_key", normalize_address("item_key")).join(bounded_broadcast(labels), "item_key", "left")


def transactions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Donations and purchases as one list. Amounts are cut to whole units of the pegged token;
    an item without a label is null."""
    once = events.where(F.col("kind").isin("donation", "purchase")).dropDuplicates(LOG_KEY)
    amount = scale_amount("amount", DECIMALS)
    return with_label(once, items).select(
        epoch_to_date("timestamp_").alias("date"), "kind", "item", (amount - amount % 1).cast("decimal(20,0)").alias("amount"),
        normalize_address("wallet").alias("wallet"), "transaction_hash", F.lit(1).alias("count"))


def market_summary(listed: DataFrame) -> DataFrame:
    """One row: items sold or supported, transactions, amount, wallets and dates."""
    return listed.agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.count("*").alias("transactions"), F.sum("amount").alias("amount"),
        F.countDistinct("item").alias("n_items"), F.countDistinct("wallet").alias("wallets"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def item_mart(labelled: DataFrame, calls: DataFrame) -> DataFrame:
    """Per kind and item: logs, wallets, amount, gas fees and the share of all wallets.

    ``labelled`` are logs with ``item``, ``value`` and ``wallet``. A transaction adds its fee
    once to an item, however many logs it has; one without a listed fee adds 0."""
    fee = signed_amount("fee.value", DECIMALS)
    fees = records(calls, "explorer").select("transaction_hash", fee.alias("fee"))
    per_call = labelled.groupBy("kind", "item", "transaction_hash").agg(F.count("*").alias("logs"), F.sum("value").alias("value"))
    sums = per_call.join(fees, "transaction_hash", "left").groupBy("kind", "item").agg(
        F.sum("logs").alias("transactions"), F.sum("value").cast(AMOUNT_TYPE).alias("amount"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(AMOUNT_TYPE).alias("gas_fees"))
    wallets = labelled.groupBy("kind", "item").agg(F.countDistinct("wallet").alias("wallets"))
    everyone = labelled.agg(F.countDistinct("wallet").alias("everyone"))
    return sums.join(wallets, ["kind", "item"]).crossJoin(F.broadcast(everyone)).select(
        "kind", "item", "transactions", "wallets", "amount", "gas_fees", safe_ratio("wallets", "everyone").alias("participation"))


def records(tx_records: DataFrame, source: str) -> DataFrame:
    return tx_records.where(F.col("source") == source).dropDuplicates(["transaction_hash"])


def contract_calls(tx_records: DataFrame, items: DataFrame) -> DataFrame:
    """Explorer transactions, each once. ``kind`` tells purchases and donations from other calls,
    whose item is null. ``fee`` is scaled to 10 places, 0 if it is missing; ``raw_fee`` is as listed."""
    called = records(tx_records, "explorer").select(
        "contract_name", "transaction_hash", "block_number", F.to_timestamp("called_at").alias("called_at"),
        F.coalesce("method", F.lit("transfer")).alias("method"), F.expr("try_cast(fee.value as decimal(38,0))").alias("raw_fee"),
        F.col("sender.hash").alias("sender"), F.col("receiver.hash").alias("receiver"), F.coalesce("has_error", F.lit(False)).alias("failed"),
        extract_nested("decoded_input", ["parameters", 0, "value"]).alias("item_key"))
    kind = F.when(F.col("method") == PURCHASE_METHOD, "purchase").when(F.col("method") == DONATION_METHOD, "donation")
    return with_label(called, items).withColumn("kind", kind).select(
        "contract_name", "transaction_hash", "block_number", "called_at", "method", "kind",
        F.when(F.col("kind").isNotNull(), F.col("item")).alias("item"), "raw_fee",
        F.round(signed_amount(F.col("raw_fee").cast("string"), DECIMALS), 10).alias("fee"), "sender", "receiver", "failed")


def contract_call_summary(calls: DataFrame) -> DataFrame:
    """Calls, contracts, methods, time range and fees in total, by contract and by method
    (``level`` says which)."""
    return (calls.groupingSets([[], ["contract_name"], ["method"]], "contract_name", "method").agg(
        F.grouping_id("contract_name", "method").alias("level"), F.count("*").alias("calls"),
        F.countDistinct(calls["contract_name"]).alias("contracts"), F.countDistinct(calls["method"]).alias("methods"),
        F.min("called_at").alias("first_call"), F.max("called_at").alias("last_call"), F.sum("fee").alias("fee"))
        .withColumn("level", F.when(F.col("level") == 3, "all").when(F.col("level") == 1, "contract").otherwise("method")))


def fees_by_method(calls: DataFrame) -> DataFrame:
    """Count, mean and sum of the fee per method, in whole base units."""
    return calls.groupBy("method").agg(F.count("raw_fee").alias("calls"), F.round(F.avg("raw_fee")).cast("decimal(38,0)").alias("mean_fee"),
                                       F.sum("raw_fee").cast("decimal(38,0)").alias("total_fee"))


def gas_fees(tx_records: DataFrame) -> DataFrame:
    """Gas used times gas price of every transaction that has both a receipt and a price, in
    base units and scaled; ``gas_price_gwei`` is the price in billions of base units."""
    receipts = records(tx_records, "receipt").select(
        "transaction_hash", "contract_name", "block_number", F.to_timestamp("called_at").alias("called_at"),
        normalize_address("from_address").alias("from_address"), normalize_address("to_address").alias("to_address"), "gas_used", "status")
    prices = records(tx_records, "chain").select("transaction_hash", "gas_price")
    fee = F.col("gas_used").cast("decimal(19,0)") * F.col("gas_price").cast("decimal(19,0)")
    return receipts.join(prices, "transaction_hash").where("gas_used is not null and gas_price is not null").withColumns({
        "gas_price_gwei": F.col("gas_price") / 1e9, "fee": fee.cast("decimal(38,0)"),
        "fee_native": scale_amount(fee.cast("decimal(38,0)").cast("string"), DECIMALS)})


def entity(app_records: DataFrame, name: str) -> DataFrame:
    return app_records.where(F.col("entity") == name).dropDuplicates(["record_id"])


def accounts(app_records: DataFrame, since: str) -> DataFrame:
    """Accounts with a login that were updated since a date; ``bitcoin`` marks addresses that
    start with b."""
    updated = F.to_timestamp("updated_at")
    return entity(app_records, "account").where((updated >= F.lit(since).cast("timestamp")) & F.col("auth_user_id").isNotNull()).select(
        "record_id", normalize_address("address").alias("address"), normalize_address("evm_address").alias("evm_address"),
        "auth_user_id", "has_modified_username", F.col("metadata.nickname").alias("nickname"), F.to_timestamp("created_at").alias("created_at"),
        updated.alias("updated_at"), F.coalesce(F.lower("address").startswith("b"), F.lit(False)).alias("bitcoin"))


def registration_summary(app_records: DataFrame) -> DataFrame:
    """Registrations with an address updated on the latest day, since 7 days before it, and in
    all, with the numbers and shares of those that prefer liquid and locked tokens."""
    listed = entity(app_records, "registration").where("address is not null").select("token_preference", parse_iso_date("updated_at").alias("date"))
    latest = listed.agg(F.max("date").alias("latest"))
    spans = F.explode(F.array(*[F.struct(F.lit(n).alias("period"), F.lit(d).alias("days")) for n, d in (("today", 0), ("7_days", 7), ("all_time", None))]))
    periods = listed.crossJoin(F.broadcast(latest)).select("*", spans.alias("span")).where("span.days is null or date >= date_sub(latest, span.days)")
    counted = periods.groupBy("span.period").agg(F.count("*").alias("addresses"), *[
        F.count_if(F.col("token_preference") == kind).alias(kind) for kind in ("liquid", "locked")])
    return counted.withColumns({f"{kind}_share": F.col(kind) / F.col("addresses") for kind in ("liquid", "locked")})


def partner_users(app_records: DataFrame) -> DataFrame:
    """Partner profiles with flat columns and parsed dates."""
    return entity(app_records, "partner").select(
        "record_id", "uuid", "email", "country_code", "preferred_currency", "display_currency", "sats_tag", "account_status", "referral_source",
        F.col("withdrawal_addresses.lightning").alias("lightning_address"), F.col("withdrawal_addresses.onchain").alias("onchain_address"),
        F.col("chain_connection.address").alias("chain_address"), F.col("chain_connection.status").alias("chain_status"),
        *[parse_iso_date(c).alias(c) for c in ("last_accepted_terms", "last_accepted_privacy_policy", "created_at", "updated_at")])


def transactions_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return transactions(read_table(spark, source_dir, "market_events"), read_table(spark, source_dir, "market_items"))


def summary_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_summary(transactions_from(spark, source_dir))


def calls_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return contract_calls(read_table(spark, source_dir, "tx_records"), read_table(spark, source_dir, "market_items"))


def call_summary_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return contract_call_summary(calls_from(spark, source_dir))


def method_fees_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees_by_method(calls_from(spark, source_dir))


def gas_fees_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return gas_fees(read_table(spark, source_dir, "tx_records"))


def registrations_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return registration_summary(read_table(spark, source_dir, "app_records"))


def partners_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return partner_users(read_table(spark, source_dir, "app_records"))
