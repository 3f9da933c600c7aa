"""Jobs over all products of the protocol: key figures, wallet profiles and retention.

Like the refresh jobs of single domains, each writes its tables below ``warehouse`` (by
default a fresh folder of the session's checkpoint folder), and a second run on the same
input changes none of them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.time import epoch_to_date
from flowmart.jobs.layers import MARTS, STAGING, Warehouse, merge_mart, write_table
from flowmart.operators import windows as win
from flowmart.operators.joins import align_series
from flowmart.plans import bridge, pools, swaps, wallets
from flowmart.plans.dims import pool_dimension, token_dimension
from flowmart.sources.sinks import merge_into_buckets
from flowmart.sources.tables import Tables


def calendar(*logs: DataFrame) -> DataFrame:
    """Every date from the first to the last log of some raw tables."""
    days = reduce(DataFrame.unionByName, [df.select(epoch_to_date("timestamp_").alias("date")) for df in logs])
    ends = days.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return ends.select(F.explode(F.sequence("first", "last")).alias("date"))


def kpi_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the protocol's key figures per day: value locked in bridge and pools, swap
    volume and fees, and wallets active that day and so far. Value locked and wallets so far
    keep their last value on quiet days, all else is 0."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "kpi")
    dims = pool_dimension(t.pool_registry, t.token_registry, t.price_quotes)
    liquidity_logs = t.pool_events.where(F.col("kind").isin("mint", "burn"))
    staged = bridge.stage(t.bridge_events, token_dimension(t.token_registry, t.price_quotes))
    swapped = swaps.with_fees(swaps.stage_swaps(t.pool_swaps, dims), swaps.stage_fees(t.pool_events, dims))
    series = [
        bridge.daily_flows(staged).select("date", F.col("tvl_usd").alias("bridge_tvl_usd")),
        pools.protocol_tvl(pools.stage_liquidity(liquidity_logs, dims)).select("date", F.col("protocol_tvl_carried").alias("pool_tvl_usd")),
        swaps.daily(swapped).select("date", "volume_usd", "fees_usd"),
        wallets.daily_users(wallets.activity(t, wallets.PROTOCOL)),
    ]
    carried = ["bridge_tvl_usd", "pool_tvl_usd", "total_users"]
    every_day = calendar(t.bridge_events, t.trove_updates, t.pool_swaps, liquidity_logs)
    aligned = reduce(lambda a, b: align_series(a, b, "date", carried=carried), series, every_day)
    filled = aligned.withColumns({c: win.last_known(c, "date") for c in carried})
    return merge_mart(filled.select(
        "date", "bridge_tvl_usd", "pool_tvl_usd", (F.col("bridge_tvl_usd") + F.col("pool_tvl_usd")).alias("total_tvl_usd"),
        "volume_usd", "fees_usd", "active_users", "total_users"), wh, "kpi_daily")


def wallet_profile_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish one profile per wallet over all products. A further run writes changed profiles only."""
    t = Tables(spark, source_dir)
    logs = wallets.activity(t, wallets.PROFILE_COUNTS)
    return merge_into_buckets(wallets.profiles(logs, t.app_records), Warehouse(spark, warehouse, "wallets").path(MARTS, "wallet_profile"), "wallet")


def cohort_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the first active week of each wallet and publish how many wallets of each weekly
    cohort came back in each later week."""
    wh = Warehouse(spark, warehouse, "cohorts")
    logs = wallets.activity(Tables(spark, source_dir), [*wallets.PROTOCOL, "market"])
    weeks = write_table(wallets.first_weeks(logs), wh, STAGING, "wallet_weeks")
    return write_table(wallets.cohorts(weeks), wh, MARTS, "wallet_cohorts")
