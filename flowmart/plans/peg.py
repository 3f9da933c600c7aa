"""Peg marts: the pegged stablecoin's price implied by its dollar pools, from
reserve updates and from swaps, with weighted price, report, history and a
deviation histogram.

A dollar pool pairs the pegged stablecoin with one of the dollar tokens below
(symbols after alias resolution). The price is the other reserve over the
pegged reserve, both scaled by their decimals and both positive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import scale_amount
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_timestamp
from flowmart.operators import windows as win
from flowmart.operators.aggregates import equal_width_histogram, weighted_mean
from flowmart.operators.filters import dedup_logs
from flowmart.operators.joins import lookup_join
from flowmart.plans.dims import DEFAULT_DECIMALS, pool_dimension
from flowmart.plans.legs import is_pegged_stable
from flowmart.sources.tables import Tables

# Dollar tokens the pegged stablecoin is priced against.
DOLLAR_TOKENS = ["USDC", "USDT", "DAI"]
# Peg health by absolute percent deviation (upper limits, exclusive).
HEALTH_LIMITS = [0.5, 1.0, 2.0, 5.0]
HEALTH_LABELS = ["HEALTHY", "GOOD", "WARNING", "CONCERN", "CRITICAL"]
# Alert levels by absolute percent deviation: green below 2, yellow below 5, else red; alert above 2.
ALERT_LIMIT = 2.0
OFF_PEG = 0.02
# Prices that one task orders for the moving volatility.
HISTORY_BLOCK = 100_000
PRICE_COLUMNS = ["transaction_hash", "log_index", "pool", "ts", "price", "deviation", "pegged_reserve"]


def dollar_pools(pools: DataFrame, dollar_tokens: list[str] = DOLLAR_TOKENS) -> DataFrame:
    """Pools pairing the pegged stablecoin with a dollar token; ``peg_leg`` is its side."""
    p0 = is_pegged_stable(0) & F.coalesce(F.col("symbol1").isin(dollar_tokens), F.lit(False))
    p1 = is_pegged_stable(1) & F.coalesce(F.col("symbol0").isin(dollar_tokens), F.lit(False))
    return pools.where(p0 | p1).select(
        F.col("address").alias("_pool_addr"), "pool", "decimals0", "decimals1",
        F.when(p0, F.lit(0)).otherwise(F.lit(1)).alias("peg_leg"))


def _below(limit_col: Column, limits, labels):
    expr = None
    for lim, lab in zip(limits, labels[:-1]):
        expr = F.when(limit_col < lim, lab) if expr is None else expr.when(limit_col < lim, lab)
    return F.when(limit_col.isNotNull(), expr.otherwise(labels[-1]))


def health_status(deviation_pct) -> Column:
    d = F.abs(F.col(deviation_pct) if isinstance(deviation_pct, str) else deviation_pct)
    return _below(d, HEALTH_LIMITS, HEALTH_LABELS)


def price_updates(syncs: DataFrame, dpools: DataFrame) -> DataFrame:
    """One row per distinct reserve update of a dollar pool with both scaled reserves positive."""
    s = syncs.select(
        "transaction_hash", "log_index", "block_number", "timestamp_", "reserve0", "reserve1",
        normalize_address("pool").alias("_pool_addr"))
    return price_from_sync_rows(dedup_logs(lookup_join(s, dpools, "_pool_addr", "inner")))


def price_from_sync_rows(j: DataFrame) -> DataFrame:
    """Price the rows of reserve updates already joined to their dollar pool."""
    r0 = scale_amount("reserve0", F.coalesce(F.col("decimals0"), F.lit(DEFAULT_DECIMALS))).cast("double")
    r1 = scale_amount("reserve1", F.coalesce(F.col("decimals1"), F.lit(DEFAULT_DECIMALS))).cast("double")
    peg = F.when(F.col("peg_leg") == 0, r0).otherwise(r1)
    other = F.when(F.col("peg_leg") == 0, r1).otherwise(r0)
    out = j.select("transaction_hash", "log_index", "block_number", "pool",
                   epoch_to_timestamp("timestamp_").alias("ts"), peg.alias("pegged_reserve"),
                   other.alias("_other"))
    out = out.where((F.col("pegged_reserve") > 0) & (F.col("_other") > 0))
    price = F.col("_other") / F.col("pegged_reserve")
    return out.withColumn("price", price).withColumn("deviation", (price - 1.0) * 100.0).drop("_other")


def weighted_price(prices: DataFrame) -> DataFrame:
    """Reserve-weighted price over all observations, its deviation and status."""
    a = prices.agg(weighted_mean("price", "pegged_reserve").alias("weighted_price"),
                   F.count(F.lit(1)).alias("observations"))
    dev = (F.col("weighted_price") - 1.0) * 100.0
    return a.select("weighted_price", dev.alias("deviation_pct"), health_status(dev).alias("status"),
                    "observations")


def report(prices: DataFrame) -> DataFrame:
    """Last, mean, min and max price, volatility, samples, off-peg count and status."""
    order = F.struct("ts", "block_number", "log_index")
    a = prices.agg(
        F.max_by("price", order).alias("last_price"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.stddev_samp("price").alias("volatility"), F.count(F.lit(1)).alias("samples"),
        F.count_if(F.abs(F.col("price") - 1.0) > OFF_PEG).alias("off_peg"))
    x, v = F.abs(F.col("last_price") - 1.0), F.col("volatility")
    status = (F.when((x < 0.01) & (v < 0.005), "EXCELLENT").when((x < 0.02) & (v < 0.01), "GOOD")
              .when((x < 0.05) & (v < 0.02), "WARNING").otherwise("CRITICAL"))
    return a.select("last_price", "mean_price", "min_price", "max_price", "volatility", "samples", "off_peg",
                    status.alias("status"))


def history(prices: DataFrame, pool: str | None = None, as_of=None, hours: int = 24 * 30) -> DataFrame:
    """A pool's prices with time in (as_of - hours, as_of], with deviation and the
    sample deviation of the last 10 prices x 100 (null until 10 rows exist).

    ``pool`` defaults to the dollar pool with the most updates and ``as_of`` to its
    latest update. Prices are ordered in blocks, so a busy pool is spread over tasks."""
    spark = prices.sparkSession
    if pool is None:
        choice = prices.groupBy("pool").agg(F.count(F.lit(1)).alias("_n")).agg(
            F.max_by("pool", F.struct("_n", F.col("pool"))).alias("_pool"))
    else:
        choice = spark.range(1).select(F.lit(pool).alias("_pool"))
    p = prices.join(F.broadcast(choice), F.col("pool") == F.col("_pool"))
    if as_of is None:
        anchor = p.agg(F.max("ts").alias("_as_of"))
    else:
        anchor = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    lo = F.col("_as_of") - F.make_dt_interval(hours=F.lit(hours))
    recent = p.crossJoin(F.broadcast(anchor)).where((F.col("ts") > lo) & (F.col("ts") <= F.col("_as_of")))
    blocks = win.overlapping_blocks(recent, ["ts", "block_number", "log_index", "transaction_hash"], 9, HISTORY_BLOCK)
    volatility = win.rolling_stddev_strict("price", 10, "_at", "_block") * 100.0
    return blocks.withColumn("volatility", volatility).where(~F.col("_before")).select(
        "transaction_hash", "log_index", "ts", "price", "deviation", "volatility")


def deviation_histogram(prices: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(prices.select("deviation"), "deviation", bins)


def swap_prices(swaps: DataFrame, dpools: DataFrame, as_of=None, hours: int = 24 * 30) -> DataFrame:
    """Price implied by each distinct swap in a dollar pool with time in
    (as_of - hours, as_of]: other out over pegged in, else other in over pegged out,
    each pair only when both are positive; other swaps are dropped.
    ``as_of`` defaults to the latest swap time."""
    s = swaps.select(
        "transaction_hash", "log_index", "amount0_in", "amount0_out", "amount1_in", "amount1_out",
        epoch_to_timestamp("timestamp_").alias("ts"), normalize_address("pool").alias("_pool_addr"))
    spark = swaps.sparkSession
    if as_of is None:
        anchor = s.agg(F.max("ts").alias("_as_of"))
    else:
        anchor = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    lo = F.col("_as_of") - F.make_dt_interval(hours=F.lit(hours))
    s = s.crossJoin(F.broadcast(anchor)).where((F.col("ts") > lo) & (F.col("ts") <= F.col("_as_of")))
    j = dedup_logs(lookup_join(s, dpools, "_pool_addr", "inner"))

    def amt(c, leg):
        return scale_amount(c, F.coalesce(F.col(f"decimals{leg}"), F.lit(DEFAULT_DECIMALS))).cast("double")

    p0 = F.col("peg_leg") == 0
    p_in = F.when(p0, amt("amount0_in", 0)).otherwise(amt("amount1_in", 1))
    p_out = F.when(p0, amt("amount0_out", 0)).otherwise(amt("amount1_out", 1))
    o_in = F.when(p0, amt("amount1_in", 1)).otherwise(amt("amount0_in", 0))
    o_out = F.when(p0, amt("amount1_out", 1)).otherwise(amt("amount0_out", 0))
    price = F.when((o_out > 0) & (p_in > 0), o_out / p_in).when((o_in > 0) & (p_out > 0), o_in / p_out)
    out = j.select("transaction_hash", "log_index", "pool", "ts", price.alias("price")).where(
        F.col("price").isNotNull())
    return out.withColumn("deviation", (F.col("price") - 1.0) * 100.0)


def alert_columns(prices: DataFrame) -> DataFrame:
    """Alert level and flag for priced updates: green below 2, yellow below 5, else red."""
    a = F.abs(F.col("deviation"))
    return prices.select("transaction_hash", "log_index", "pool", "ts", "price", "deviation",
                         _below(a, [ALERT_LIMIT, 5.0], ["green", "yellow", "red"]).alias("level"),
                         (a > ALERT_LIMIT).alias("alert"))


# ---------------------------------------------------------------- entry points (spark, source_dir)

def dollar_pools_from(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return dollar_pools(pool_dimension(t.pool_registry, t.token_registry, t.price_quotes))


def prices_from(spark, source_dir):
    return price_updates(Tables(spark, source_dir).reserve_syncs, dollar_pools_from(spark, source_dir))


def price_from_reserves_from(spark, source_dir):
    return prices_from(spark, source_dir).select(*PRICE_COLUMNS)


def weighted_price_from(spark, source_dir):
    return weighted_price(prices_from(spark, source_dir))


def report_from(spark, source_dir):
    return report(prices_from(spark, source_dir))


def history_from(spark, source_dir):
    return history(prices_from(spark, source_dir))


def deviation_histogram_from(spark, source_dir):
    return deviation_histogram(prices_from(spark, source_dir))


def price_from_swaps_from(spark, source_dir):
    return swap_prices(Tables(spark, source_dir).pool_swaps, dollar_pools_from(spark, source_dir))
