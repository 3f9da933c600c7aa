"""Wallets across all products: profiles, daily active wallets and weekly cohorts.

An activity is a log that names a wallet: the depositor or withdrawer of a bridge log, the
borrower of a loan log, the receiver of a swap, the provider of a liquidity log, the staker
of a stake and the donor or customer of a marketplace log. Amounts, tokens and pools don't
matter. A wallet's days or weeks are collected into one set first: it is bounded by the
calendar, so that a wallet that holds a large part of all logs needs little room.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date, week_ending_sunday
from flowmart.operators import windows as win
from flowmart.plans.bridge import DEPOSIT_ENTITY, WITHDRAWAL_ENTITY
from flowmart.sources.tables import Tables

#: Column of a wallet's profile that counts the logs of a product.
PROFILE_COUNTS = {"bridge": "bridge_logs", "loans": "loan_updates", "swaps": "swaps", "liquidity": "liquidity_logs",
                  "stakes": "stakes", "market": "market_logs"}
#: Products whose wallets count as users of the protocol.
PROTOCOL = ("bridge", "loans", "swaps", "liquidity")


def product_logs(t: Tables, product: str) -> DataFrame:
    """Key, wallet and epoch of a product's logs."""
    def of(df: DataFrame, wallet: str | Column, key=("transaction_hash", "log_index"), epoch="timestamp_") -> DataFrame:
        return df.select(F.lit(product).alias("product"), *[F.col(k).cast("string").alias(f"key{i}") for i, k in enumerate(key)],
                         (F.col(wallet) if isinstance(wallet, str) else wallet).alias("wallet"), F.col(epoch).alias("epoch"))

    if product == "bridge":
        entity = F.col("entity")
        return of(t.bridge_events, F.when(entity == DEPOSIT_ENTITY, F.col("recipient")).when(entity == WITHDRAWAL_ENTITY, F.col("sender")))
    if product == "loans":
        return of(t.trove_updates, "borrower")
    if product == "swaps":
        return of(t.pool_swaps, "to_address")
    if product == "liquidity":
        return of(t.pool_events.where(F.col("kind").isin("mint", "burn")), "sender")
    if product == "market":
        return of(t.market_events, "wallet")
    return of(t.stakes, "staker.id", ("stake_id", "stake_id"), "initialized_at")


def activity(t: Tables, products) -> DataFrame:
    """``product``, ``key0``, ``key1``, ``wallet`` and UTC ``date`` of every log that names a
    wallet; repeated logs are still there."""
    logs = reduce(DataFrame.unionByName, [product_logs(t, p) for p in products])
    return logs.select("product", "key0", "key1", normalize_address("wallet").alias("wallet"),
                       epoch_to_date("epoch").alias("date")).where(F.col("wallet") != "")


def profiles(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per wallet: its distinct logs per product, its first and last day, and whether
    an application account has it as an address."""
    once = logs.dropDuplicates(["product", "key0", "key1"])
    counted = once.groupBy("wallet").agg(
        *[F.count_if(F.col("product") == p).alias(c) for p, c in PROFILE_COUNTS.items()],
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    used = [F.when(F.col(c) > 0, 1).otherwise(0) for c in PROFILE_COUNTS.values()]
    known = (accounts.where(F.col("entity") == "account")
             .select(F.explode(F.array(normalize_address("address"), normalize_address("evm_address"))).alias("wallet"))
             .where(F.col("wallet") != "").distinct().withColumn("has_account", F.lit(True)))
    return counted.join(known, "wallet", "left").select(
        "wallet", *PROFILE_COUNTS.values(), reduce(Column.__add__, used).cast("int").alias("products"),
        "first_date", "last_date", F.coalesce("has_account", F.lit(False)).alias("has_account"))


def active_periods(logs: DataFrame, period: Column) -> DataFrame:
    """Per wallet: the ``first`` period with a log and all ``periods`` with one."""
    found = logs.groupBy("wallet").agg(F.collect_set(period).alias("periods"))
    return found.select("wallet", F.array_min("periods").alias("first"), "periods")


def daily_users(logs: DataFrame) -> DataFrame:
    """Per date with a log: wallets active on it, and wallets seen on or before it."""
    days = active_periods(logs, F.col("date")).select("first", F.explode("periods").alias("date"))
    counts = days.groupBy("date").agg(F.count("*").alias("active_users"), F.count_if(F.col("date") == F.col("first")).alias("_new"))
    return counts.select("date", "active_users", win.running_total("_new", "date").alias("total_users"))


def first_weeks(logs: DataFrame) -> DataFrame:
    """Per wallet: its first active week and all its active weeks, each labelled by its Sunday."""
    return active_periods(logs, week_ending_sunday("date")).select("wallet", F.col("first").alias("cohort"), F.col("periods").alias("weeks"))


def cohorts(wallet_weeks: DataFrame) -> DataFrame:
    """How many wallets of each weekly cohort were active in each later week, up to the last
    week with any active wallet."""
    since = (F.datediff("week", "cohort") / 7).cast("int")
    active = (wallet_weeks.select("cohort", F.explode("weeks").alias("week"))
              .groupBy("cohort", since.alias("weeks_since")).agg(F.count("*").alias("active")))
    last = active.agg(F.max(F.date_add("cohort", F.col("weeks_since") * 7)).alias("last"))
    sizes = active.where(F.col("weeks_since") == 0).select("cohort", F.col("active").alias("cohort_size"))
    weeks = F.sequence(F.lit(0), (F.datediff("last", "cohort") / 7).cast("int"))
    every = sizes.crossJoin(F.broadcast(last)).select("cohort", "cohort_size", F.explode(weeks).alias("weeks_since"))
    return every.join(active, ["cohort", "weeks_since"], "left").select(
        "cohort", "weeks_since", "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))
