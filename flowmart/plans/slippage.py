"""How far swaps fall short of their pool's rate just before them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.functions.amounts import integer_text
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_micros, epoch_to_date
from flowmart.operators.filters import dedup_logs
from flowmart.operators.joins import asof_join, lookup_join

SWAP_AMOUNTS = ["amount0_in", "amount0_out", "amount1_in", "amount1_out"]
#: Seconds of a pool's history that one task puts in order.
SLICE = 86_400


def base_units(column: str) -> Column:
    """Amount in base units, null unless it is a whole number of 38 digits at most."""
    return integer_text(column).try_cast("decimal(38,0)").cast("double").alias(column)


def second() -> Column:
    return F.floor(epoch_micros("timestamp_") / 1_000_000).alias("second")


def priced_swaps(swaps: DataFrame, reserves: DataFrame, pools: DataFrame) -> DataFrame:
    """Each swap of a known pool with its ``rate``, the ``fair_rate`` of the pool's reserves
    before it, and its ``slippage`` in percent; all null where one is not known."""
    named = dedup_logs(swaps).select("transaction_hash", "log_index", normalize_address("pool").alias("address"),
                                     epoch_to_date("timestamp_").alias("date"), second(), *map(base_units, SWAP_AMOUNTS))
    known = lookup_join(named, pools.select(normalize_address("address").alias("address"), "pool"), "address", "inner")
    updates = reserves.select(normalize_address("pool").alias("address"), second(), epoch_micros("timestamp_").alias("micros"), "block_number",
                              "log_index", "transaction_hash", base_units("reserve0"), base_units("reserve1")).where("reserve0 > 0 and reserve1 > 0")
    found = asof_join(known, updates, ["address"], "second", ["micros", "block_number", "log_index", "transaction_hash"], "before", SLICE)
    first = (F.col("amount1_out") > 0) & (F.col("amount0_in") > 0)
    other = (F.col("amount0_out") > 0) & (F.col("amount1_in") > 0)
    reserve0, reserve1 = F.col("before.reserve0"), F.col("before.reserve1")
    rated = found.select(
        "transaction_hash", "log_index", "pool", "date",
        F.when(first, F.try_divide("amount1_out", "amount0_in")).when(other, F.try_divide("amount0_out", "amount1_in")).alias("rate"),
        F.when(first, reserve1 / reserve0).when(other, reserve0 / reserve1).alias("fair_rate"))
    return rated.withColumn("slippage", (F.col("rate") / F.col("fair_rate") - 1.0) * 100.0)


def daily_slippage(priced: DataFrame) -> DataFrame:
    """Per pool and date: swaps, those with a slippage, and its mean and worst."""
    return priced.groupBy("pool", "date").agg(
        F.count("*").alias("swaps"), F.count("slippage").alias("priced_swaps"), F.avg("slippage").alias("avg_slippage"),
        F.min("slippage").alias("worst_slippage"))
