"""Liquidity-pool marts: staged liquidity logs and daily statistics, per-pool and
protocol TVL, volume and fees, efficiency scores and report tables.

Mints are deposits and burns withdrawals. A row's USD value is the sum of its
priced legs, an unpriced leg adding 0. Per-pool windows run over pool-day rows
(aggregated first), never over raw events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.functions.amounts import scale_amount
from flowmart.functions.ratios import change, pct_change, ratio_or_inf, safe_ratio
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date, seconds_to_date
from flowmart.operators import windows as win
from flowmart.operators.filters import dedup_logs
from flowmart.operators.joins import lookup_join
from flowmart.plans.dims import DEFAULT_DECIMALS, pool_dimension, symbol_dimension
from flowmart.plans.legs import (POOL_BTC_DERIVATIVES, POOL_DOLLAR_LEGS, attach_pool,
                                 preferred_value, scale_legs)
from flowmart.session import stored
from flowmart.sources.tables import Tables

LIQUIDITY_KINDS = {"mint": "deposit", "burn": "withdrawal"}
LIQUIDITY_COLUMNS = [
    "transaction_hash", "log_index", "date", "pool", "type", "sender", "amount0", "amount1",
    "amount0_usd", "amount1_usd", "value_usd",
]
STATS_COLUMNS = [
    "stat_id", "kind", "date", "pool", "display_name", "symbol0", "symbol1", "amount0", "amount1",
    "amount0_usd", "amount1_usd", "total_usd",
]
# Pools below this TVL are listed as small in the report tables.
SMALL_POOL_TVL = 100_000.0


def _dep():
    return F.col("type") == "deposit"


def _wd():
    return F.col("type") == "withdrawal"


# ---------------------------------------------------------------- staging

def stage_liquidity(events: DataFrame, pools: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per distinct mint or burn of a known pool, both legs scaled and priced."""
    ev = dedup_logs(events.where(F.col("kind").isin(*LIQUIDITY_KINDS)), deduplicated=deduplicated)
    kind = F.col("kind")
    ev = ev.select(
        "transaction_hash", "log_index", "pool", "amount0", "amount1",
        epoch_to_date("timestamp_").alias("date"),
        F.when(kind == "mint", "deposit").when(kind == "burn", "withdrawal").alias("type"),
        normalize_address("sender").alias("sender"),
    )
    staged = scale_legs(attach_pool(ev, pools), {"amount0": 0, "amount1": 1})
    return staged.withColumn(
        "value_usd", F.coalesce("amount0_usd", F.lit(0.0)) + F.coalesce("amount1_usd", F.lit(0.0)))


def stage_stats(stats: DataFrame, pools: DataFrame, symbols: DataFrame) -> DataFrame:
    """Daily pool statistics flattened: registry pool, display name, legs resolved
    through aliases, scaled and priced; ``total_usd`` is null when a leg is."""
    s = stats.where(F.col("pool").isNotNull()).dropDuplicates(["stat_id", "kind"]).select(
        "stat_id", "kind", seconds_to_date("day_start").alias("date"),
        normalize_address(F.col("pool.id")).alias("_pool_addr"),
        F.col("pool.token0.symbol").alias("_s0"), F.col("pool.token1.symbol").alias("_s1"),
        "total0", "total1",
    )
    dim = pools.select(F.col("address").alias("_pool_addr"), "pool", "display_name")
    s = lookup_join(s, dim, "_pool_addr", "inner")
    for i in (0, 1):
        leg = symbols.select(F.col("lookup_symbol").alias(f"_s{i}"), F.col("symbol").alias(f"symbol{i}"),
                             F.col("decimals").alias(f"_d{i}"), F.col("usd_rate").alias(f"_r{i}"))
        s = lookup_join(s, leg, f"_s{i}")
    out = s
    for i in (0, 1):
        amt = scale_amount(f"total{i}", F.coalesce(F.col(f"_d{i}"), F.lit(DEFAULT_DECIMALS)))
        out = out.withColumn(f"amount{i}", amt).withColumn(f"amount{i}_usd", amt.cast("double") * F.col(f"_r{i}"))
    out = out.withColumn("symbol0", F.coalesce("symbol0", "_s0")).withColumn("symbol1", F.coalesce("symbol1", "_s1"))
    return out.withColumn("total_usd", F.col("amount0_usd") + F.col("amount1_usd")).select(*STATS_COLUMNS)


# ---------------------------------------------------------------- TVL

def pool_day(liquidity: DataFrame) -> DataFrame:
    """Per pool and date: flows, leg flows, counts and distinct senders."""
    a0 = F.coalesce("amount0_usd", F.lit(0.0))
    a1 = F.coalesce("amount1_usd", F.lit(0.0))
    sign = F.when(_dep(), F.lit(1.0)).otherwise(F.lit(-1.0))
    return liquidity.groupBy("pool", "date").agg(
        F.coalesce(F.sum(F.when(_dep(), F.col("value_usd"))), F.lit(0.0)).alias("deposits_usd"),
        F.coalesce(F.sum(F.when(_wd(), F.col("value_usd"))), F.lit(0.0)).alias("withdrawals_usd"),
        F.sum(a0 * sign).alias("_net0"), F.sum(a1 * sign).alias("_net1"),
        F.count(F.lit(1)).alias("tx_count"), F.count_distinct("sender").alias("users"),
    ).withColumn("net_flow_usd", F.col("deposits_usd") - F.col("withdrawals_usd"))


def daily_tvl(liquidity: DataFrame) -> DataFrame:
    """Per pool and date: closing TVL per leg and in total, flows, counts, users,
    flow ratio, changes and 7-row means."""
    d = pool_day(liquidity)
    d = d.withColumn("tvl_usd", win.running_total("net_flow_usd", "date", "pool"))
    prev = win.lagged("tvl_usd", 1, "date", "pool")
    return d.select(
        "pool", "date", "deposits_usd", "withdrawals_usd", "net_flow_usd",
        win.running_total("_net0", "date", "pool").alias("tvl0_usd"),
        win.running_total("_net1", "date", "pool").alias("tvl1_usd"),
        "tvl_usd", "tx_count", "users",
        ratio_or_inf("deposits_usd", "withdrawals_usd").alias("flow_ratio"),
        (F.col("tvl_usd") - prev).alias("tvl_change"),
        pct_change("tvl_usd", prev).alias("tvl_pct_change"),
        win.rolling_mean("deposits_usd", 7, "date", "pool").alias("deposits_ma7"),
        win.rolling_mean("withdrawals_usd", 7, "date", "pool").alias("withdrawals_ma7"),
        win.rolling_mean("net_flow_usd", 7, "date", "pool").alias("net_flow_ma7"),
        win.rolling_mean("tvl_usd", 7, "date", "pool").alias("tvl_ma7"),
    )


def refresh_mart(liquidity: DataFrame) -> DataFrame:
    d = pool_day(liquidity)
    return d.select("pool", "date", "deposits_usd", "withdrawals_usd", "net_flow_usd",
                    win.running_total("net_flow_usd", "date", "pool").alias("tvl_usd"), "tx_count", "users")


def protocol_tvl(liquidity: DataFrame) -> DataFrame:
    """Protocol-wide daily TVL from pool-day rows. ``protocol_tvl`` adds the closing
    TVL of pools active that day only; ``protocol_tvl_carried`` is the running sum
    of protocol net flow, which counts every pool."""
    p = daily_tvl(liquidity)
    d = p.groupBy("date").agg(
        F.sum("deposits_usd").alias("protocol_deposits_usd"),
        F.sum("withdrawals_usd").alias("protocol_withdrawals_usd"),
        F.sum("net_flow_usd").alias("protocol_net_flow_usd"),
        F.sum("tvl_usd").alias("protocol_tvl"),
        F.count(F.lit(1)).alias("active_pools"),
        F.sum("users").alias("users"),
    )
    prev = win.lagged("protocol_tvl", 1, "date")
    return d.select(
        "date", "protocol_deposits_usd", "protocol_withdrawals_usd", "protocol_net_flow_usd",
        "protocol_tvl",
        win.running_total("protocol_net_flow_usd", "date").alias("protocol_tvl_carried"),
        "active_pools",
        ratio_or_inf("protocol_deposits_usd", "protocol_withdrawals_usd").alias("flow_ratio"),
        (F.col("protocol_tvl") - prev).alias("tvl_change"),
        pct_change("protocol_tvl", prev).alias("tvl_pct_change"),
        win.rolling_mean("protocol_tvl", 7, "date").alias("tvl_ma7"),
        F.col("users").cast("long").alias("users"),
    )


def tvl_snapshot(liquidity: DataFrame, pools: DataFrame) -> DataFrame:
    """Per pool with liquidity logs: current TVL (null when a leg is unpriced), pair,
    first and last date, transactions and users."""
    per = liquidity.groupBy("pool").agg(
        F.sum(F.when(_dep(), F.col("value_usd")).otherwise(-F.col("value_usd"))).alias("_tvl"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("tx_count"), F.count_distinct("sender").alias("users"),
    )
    dim = pools.select("pool", "token0", "token1", "rate0", "rate1")
    j = lookup_join(per, dim, "pool")
    priced = F.col("rate0").isNotNull() & F.col("rate1").isNotNull()
    return j.select("pool", "token0", "token1", F.when(priced, F.col("_tvl")).alias("tvl_usd"),
                    "first_date", "last_date", "tx_count", "users")


# ---------------------------------------------------------------- volume and fees

def volume_days(stats: DataFrame, pools: DataFrame) -> DataFrame:
    """Volume statistics, one row per pool and date (the largest ``stat_id`` of a
    repeated day), with the preferred-leg ``volume_usd``."""
    v = stats.where(F.col("kind") == "volume")
    picked = v.groupBy("pool", "date").agg(F.max_by(F.struct(*[c for c in v.columns if c not in ("pool", "date")]),
                                                    "stat_id").alias("_r")).select("pool", "date", "_r.*")
    legs = pools.select("pool", F.col("symbol0").alias("_rs0"), F.col("symbol1").alias("_rs1"),
                        "pegged0", "pegged1", "type0", "type1")
    j = lookup_join(picked, legs, "pool")
    vol = preferred_value(F.col("amount0_usd"), F.col("amount1_usd"), POOL_DOLLAR_LEGS, POOL_BTC_DERIVATIVES)
    return j.withColumn("volume_usd", vol)


def daily_volume(stats: DataFrame, pools: DataFrame) -> DataFrame:
    d = volume_days(stats, pools)
    return d.select(
        "pool", "date", "volume_usd", "amount0_usd", "amount1_usd",
        ratio_or_inf("amount0_usd", "amount1_usd").alias("leg_ratio"),
        win.rolling_mean("volume_usd", 7, "date", "pool").alias("volume_ma7"),
        win.rolling_mean("volume_usd", 30, "date", "pool").alias("volume_ma30"),
        change("volume_usd", win.lagged("volume_usd", 1, "date", "pool")).alias("volume_growth"),
    )


def protocol_volume(stats: DataFrame, pools: DataFrame) -> DataFrame:
    d = volume_days(stats, pools).groupBy("date").agg(
        F.sum("volume_usd").alias("volume_usd"), F.sum("amount0_usd").alias("amount0_usd"),
        F.sum("amount1_usd").alias("amount1_usd"), F.count(F.lit(1)).alias("active_pools"))
    return d.select(
        "date", "volume_usd", "amount0_usd", "amount1_usd", "active_pools",
        ratio_or_inf("amount0_usd", "amount1_usd").alias("leg_ratio"),
        win.rolling_mean("volume_usd", 7, "date").alias("volume_ma7"),
        win.rolling_mean("volume_usd", 30, "date").alias("volume_ma30"),
        change("volume_usd", win.lagged("volume_usd", 1, "date")).alias("volume_growth"),
        safe_ratio("volume_usd", "active_pools").alias("volume_per_pool"),
    )


def daily_fees(stats: DataFrame) -> DataFrame:
    """Per pool and date: fees per leg and in total, summed over the day's fee rows;
    a row with an unpriced leg adds nothing to the total."""
    f = stats.where(F.col("kind") == "fees")
    return f.groupBy("pool", "date").agg(
        F.coalesce(F.sum("amount0_usd"), F.lit(0.0)).alias("fees0_usd"),
        F.coalesce(F.sum("amount1_usd"), F.lit(0.0)).alias("fees1_usd"),
        F.coalesce(F.sum("total_usd"), F.lit(0.0)).alias("total_fees_usd"),
    )


def protocol_fees(stats: DataFrame) -> DataFrame:
    d = daily_fees(stats).groupBy("date").agg(
        F.sum("total_fees_usd").alias("total_fees_usd"), F.count(F.lit(1)).alias("pools"))
    return d.select(
        "date", "total_fees_usd", "pools",
        win.rolling_mean("total_fees_usd", 7, "date").alias("fees_ma7"),
        win.rolling_mean("total_fees_usd", 30, "date").alias("fees_ma30"),
        change("total_fees_usd", win.lagged("total_fees_usd", 1, "date")).alias("fees_growth"),
    )


def volume_totals(stats: DataFrame) -> DataFrame:
    v = stats.where(F.col("kind") == "volume").groupBy("pool").agg(
        F.coalesce(F.sum("amount0_usd"), F.lit(0.0)).alias("volume0_usd"),
        F.coalesce(F.sum("amount1_usd"), F.lit(0.0)).alias("volume1_usd"))
    total = F.col("volume0_usd") + F.col("volume1_usd")
    return v.select("pool", "volume0_usd", "volume1_usd", total.alias("total_usd"), (total / 2.0).alias("avg_usd"))


def volume_signals(stats: DataFrame, pools: DataFrame) -> DataFrame:
    d = volume_days(stats, pools).select(
        "pool", "date", F.col("amount0_usd").alias("volume0_usd"),
        F.col("amount1_usd").alias("volume1_usd"), "total_usd")
    cols = ["pool", "date", "volume0_usd", "volume1_usd", "total_usd"]
    names = ["volume0_usd", "volume1_usd", "total_usd"]
    for n in (7, 30):
        cols += [win.rolling_mean(c, n, "date", "pool").alias(f"{c}_ma{n}") for c in names]
    cols += [change(c, win.lagged(c, 7, "date", "pool")).alias(f"{c}_change7") for c in names]
    p90 = d.groupBy("pool").agg(F.percentile("total_usd", 0.9).alias("_p90"))
    out = d.join(F.broadcast(p90), "pool").select(
        *cols, F.coalesce(F.col("total_usd") > F.col("_p90"), F.lit(False)).alias("high_volume"))
    return out


def volume_increments(stats: DataFrame, pools: DataFrame) -> DataFrame:
    """Treat a pool's volume total as a cumulative counter and return daily increments."""
    d = volume_days(stats, pools).select("pool", "date", "total_usd")
    return d.withColumn("increment", win.deaccumulate("total_usd", "date", "pool"))


# ---------------------------------------------------------------- efficiency and reports

def _latest_stat_date(stats: DataFrame) -> DataFrame:
    return stats.agg(F.max("date").alias("_as_of"))


def efficiency(liquidity: DataFrame, stats: DataFrame, pools: DataFrame, as_of=None) -> DataFrame:
    """Per pool: recent mean daily volume and fees against TVL, capital efficiency,
    fee APR and a composite score of average-tie percentile ranks.

    ``as_of`` defaults to the latest statistics date; "recent" is the dates from
    ``as_of - 7`` to ``as_of``."""
    anchor = (_latest_stat_date(stats) if as_of is None
              else stats.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of")))
    recent = (F.col("date") >= F.date_sub("_as_of", 7)) & (F.col("date") <= F.col("_as_of"))
    vol = volume_days(stats, pools).crossJoin(F.broadcast(anchor)).where(recent).groupBy("pool").agg(
        F.avg("volume_usd").alias("avg_volume_usd"))
    fees = daily_fees(stats).crossJoin(F.broadcast(anchor)).where(recent).groupBy("pool").agg(
        F.avg("total_fees_usd").alias("avg_fees_usd"))
    snap = tvl_snapshot(liquidity, pools).select("pool", "tvl_usd")
    j = snap.join(vol, "pool", "left").join(fees, "pool", "left")
    ratio = safe_ratio("avg_volume_usd", "tvl_usd")
    j = j.withColumn("ratio", ratio).withColumn("capital_efficiency", F.col("ratio") * 365.0).withColumn(
        "fee_apr", safe_ratio(F.col("avg_fees_usd") * 365.0, "tvl_usd") * 100.0)
    score = 100.0 * (0.4 * win.percentile_rank("capital_efficiency") + 0.3 * win.percentile_rank("fee_apr")
                     + 0.3 * win.percentile_rank("ratio"))
    return j.select("pool", "tvl_usd", "avg_volume_usd", "avg_fees_usd", "ratio", "capital_efficiency",
                    "fee_apr", score.alias("score"))


def summary(liquidity: DataFrame, stats: DataFrame, pools: DataFrame, as_of=None, eff: DataFrame | None = None) -> DataFrame:
    """One row over all pools. Pass the rows of ``efficiency`` as ``eff`` where they are known."""
    eff = efficiency(liquidity, stats, pools, as_of) if eff is None else eff
    anchor = (_latest_stat_date(stats) if as_of is None
              else stats.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of")))
    recent = (F.col("date") >= F.date_sub("_as_of", 7)) & (F.col("date") <= F.col("_as_of"))
    v = volume_days(stats, pools).crossJoin(F.broadcast(anchor)).where(recent).agg(
        F.coalesce(F.sum("volume_usd"), F.lit(0.0)).alias("volume_7d"))
    f = daily_fees(stats).crossJoin(F.broadcast(anchor)).where(recent).agg(
        F.coalesce(F.sum("total_fees_usd"), F.lit(0.0)).alias("fees_7d"))
    e = eff.agg(F.sum("tvl_usd").alias("total_tvl"), F.count_if(F.col("tvl_usd") > 0).alias("pools_with_tvl"),
                F.avg("fee_apr").alias("avg_fee_apr"), F.avg("score").alias("avg_score"))
    return e.crossJoin(v).crossJoin(f).select("total_tvl", "volume_7d", "fees_7d", "pools_with_tvl",
                                             "avg_fee_apr", "avg_score")


def insights(liquidity: DataFrame, stats: DataFrame, pools: DataFrame, as_of=None) -> DataFrame:
    """Report figures in long form ``(section, rank, pool, value)``: 7-row change of
    carried protocol TVL; over the last 7 daily rows the peak TVL, mean gross flow,
    net flow and mean users; the top five pools by score; the best pool by score,
    fee APR and efficiency; the top pool's share of TVL; pools under the small-TVL line."""
    prot = protocol_tvl(liquidity).withColumn(
        "_from_end", F.row_number().over(Window.orderBy(F.col("date").desc())))
    last7 = prot.where(F.col("_from_end") <= 7)
    tvl_now = prot.where(F.col("_from_end") == 1).select(F.col("protocol_tvl_carried").alias("_now"))
    tvl_then = prot.where(F.col("_from_end") == 8).select(F.col("protocol_tvl_carried").alias("_then"))
    change7 = tvl_now.crossJoin(tvl_then).select(
        F.lit("tvl_change_7").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("pool"), pct_change("_now", "_then").alias("value"))
    flows = last7.agg(
        F.max("protocol_tvl_carried").alias("peak_tvl_7"),
        F.avg(F.col("protocol_deposits_usd") + F.col("protocol_withdrawals_usd")).alias("avg_gross_flow_7"),
        F.sum("protocol_net_flow_usd").alias("net_flow_7"), F.avg("users").alias("avg_users_7"))
    flow_rows = flows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("section"), F.lit(None).cast("int").alias("rank"),
                 F.lit(None).cast("string").alias("pool"), F.col(c).cast("double").alias("value"))
        for c in flows.columns])))
    eff = efficiency(liquidity, stats, pools, as_of)
    ranked = eff.select(
        "pool", "tvl_usd", "score", "fee_apr", "capital_efficiency",
        *[F.when(F.col(m).isNotNull(), F.row_number().over(
            Window.orderBy(F.col(m).desc_nulls_last(), F.col("pool")))).alias(f"_r_{m}")
          for m in ("score", "fee_apr", "capital_efficiency", "tvl_usd")],
        (safe_ratio("tvl_usd", F.sum("tvl_usd").over(Window.partitionBy())) * 100.0).alias("_share"),
    )
    lit_null_rank = F.lit(None).cast("int")
    per_pool = ranked.select(F.inline(F.array(
        F.struct(F.when(F.col("_r_score") <= 5, F.lit("top_score")).alias("section"),
                 F.col("_r_score").cast("int").alias("rank"), F.col("pool"), F.col("score").alias("value")),
        *[F.struct(F.when(F.col(f"_r_{m}") == 1, F.lit(f"best_{m}")).alias("section"),
                   F.lit(1).alias("rank"), F.col("pool"), F.col(m).cast("double").alias("value"))
          for m in ("score", "fee_apr", "capital_efficiency")],
        F.struct(F.when(F.col("_r_tvl_usd") == 1, F.lit("top_pool_tvl_share")).alias("section"),
                 F.lit(1).alias("rank"), F.col("pool"), F.col("_share").alias("value")),
        F.struct(F.when(F.col("tvl_usd") < SMALL_POOL_TVL, F.lit("small_pool")).alias("section"),
                 lit_null_rank.alias("rank"), F.col("pool"), F.col("tvl_usd").alias("value")),
    ))).where(F.col("section").isNotNull())
    return change7.unionByName(flow_rows).unionByName(per_pool)


# ---------------------------------------------------------------- entry points (spark, source_dir)

def _dims(t: Tables):
    pools = pool_dimension(t.pool_registry, t.token_registry, t.price_quotes)
    return pools, symbol_dimension(t.token_registry, t.price_quotes)


def liquidity_from(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    pools, _ = _dims(t)
    return stage_liquidity(t.pool_events, pools)


def stats_from(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    pools, syms = _dims(t)
    return stage_stats(t.pool_day_stats, pools, syms)


def _all(spark, source_dir):
    t = Tables(spark, source_dir)
    pools, syms = _dims(t)
    return stage_liquidity(t.pool_events, pools), stage_stats(t.pool_day_stats, pools, syms), pools


def liquidity_staging_from(spark, source_dir):
    return liquidity_from(spark, source_dir).select(*LIQUIDITY_COLUMNS)


def stats_staging_from(spark, source_dir):
    return stats_from(spark, source_dir)


def daily_tvl_from(spark, source_dir):
    return daily_tvl(liquidity_from(spark, source_dir))


def protocol_tvl_from(spark, source_dir):
    return protocol_tvl(liquidity_from(spark, source_dir))


def tvl_snapshot_from(spark, source_dir):
    t = Tables(spark, source_dir)
    pools, _ = _dims(t)
    return tvl_snapshot(stage_liquidity(t.pool_events, pools), pools)


def daily_volume_from(spark, source_dir):
    t = Tables(spark, source_dir)
    pools, syms = _dims(t)
    return daily_volume(stage_stats(t.pool_day_stats, pools, syms), pools)


def protocol_volume_from(spark, source_dir):
    t = Tables(spark, source_dir)
    pools, syms = _dims(t)
    return protocol_volume(stage_stats(t.pool_day_stats, pools, syms), pools)


def daily_fees_from(spark, source_dir):
    return daily_fees(stats_from(spark, source_dir))


def protocol_fees_from(spark, source_dir):
    return protocol_fees(stats_from(spark, source_dir))


def volume_totals_from(spark, source_dir):
    return volume_totals(stats_from(spark, source_dir))


def volume_signals_from(spark, source_dir):
    t = Tables(spark, source_dir)
    pools, syms = _dims(t)
    return volume_signals(stage_stats(t.pool_day_stats, pools, syms), pools)


def volume_increments_from(spark, source_dir):
    t = Tables(spark, source_dir)
    pools, syms = _dims(t)
    return volume_increments(stage_stats(t.pool_day_stats, pools, syms), pools)


def efficiency_from(spark, source_dir):
    return efficiency(*_all(spark, source_dir))


def summary_from(spark, source_dir):
    return summary(*_all(spark, source_dir))


def insights_from(spark, source_dir):
    liquidity, stats, dims = _all(spark, source_dir)
    return insights(stored(liquidity), stored(stats), dims)


def refresh_mart_from(spark, source_dir):
    return refresh_mart(liquidity_from(spark, source_dir))
