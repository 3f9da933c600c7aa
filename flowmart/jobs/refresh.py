"""Refresh jobs, one per domain. Each reads the raw tables under ``source_dir``
with declared schemas, loads them idempotently into ``<warehouse>/raw``, writes
staging tables and merges its marts. Running a job twice on the same input
changes no written table.

``warehouse`` defaults to a fresh folder under the session's checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.jobs.layers import MARTS, STAGING, Warehouse, land_raw, merge_mart, write_table
from flowmart.plans import bridge, lending, peg, pools, staking, swaps, transfers
from flowmart.plans.dims import pool_dimension, symbol_dimension, token_dimension
from flowmart.sources.sinks import load_report, metrics_snapshot, observed_load
from flowmart.sources.tables import Tables

BRIDGE_REFRESH_COLUMNS = [
    "date", "deposits_usd", "withdrawals_usd", "deposit_count", "withdrawal_count", "volume_usd",
    "net_flow_usd", "tvl_usd", "deposit_wallets", "withdrawal_wallets",
]


def bridge_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land raw bridge logs, stage them priced, and publish the daily flow and TVL marts."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "bridge")
    events, checks = observed_load(t.bridge_events)
    raw = land_raw(events, wh, "bridge_events")
    write_table(load_report(spark, checks), wh, STAGING, "bridge_load_report")
    staged = bridge.stage(raw, token_dimension(t.token_registry, t.price_quotes), deduplicated=True)
    staged = write_table(staged, wh, STAGING, "bridge_events")
    merge_mart(bridge.daily_overall(staged), wh, "bridge_daily_overall")
    merge_mart(bridge.daily_by_token(staged), wh, "bridge_daily_by_token")
    return merge_mart(bridge.daily_refresh_mart(staged), wh, "bridge_daily").select(
        *BRIDGE_REFRESH_COLUMNS)


LENDING_REFRESH_COLUMNS = [
    "borrower", "last_date", "principal", "coll", "interest", "coll_usd", "coll_ratio", "liquidation_buffer", "risk",
]


def lending_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    summary_out: list | None = None) -> DataFrame:
    """Stage loan logs and liquidations, derive open positions with risk bands,
    publish the daily loan mart and the risk distribution. Returns open positions;
    the one-row system summary is appended to ``summary_out`` when given."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "lending")
    price = lending.collateral_price(token_dimension(t.token_registry, t.price_quotes))
    raw_updates = land_raw(t.trove_updates, wh, "trove_updates")
    raw_liq = land_raw(t.trove_liquidations, wh, "trove_liquidations")
    loans = write_table(lending.stage_loans(raw_updates, price, deduplicated=True), wh, STAGING, "loans")
    liq = write_table(lending.stage_liquidations(raw_liq, deduplicated=True), wh, STAGING, "liquidations")
    positions = write_table(lending.open_positions(loans, liq), wh, STAGING, "open_positions")
    merge_mart(lending.daily(loans), wh, "loan_daily")
    write_table(lending.risk_distribution(positions), wh, MARTS, "loan_risk_distribution")
    summary = write_table(lending.system_summary(loans, liq, positions, price), wh, MARTS, "loan_system_summary")
    if summary_out is not None:
        summary_out.append(summary)
    return positions.select(*LENDING_REFRESH_COLUMNS)


POOLS_REFRESH_COLUMNS = ["pool", "date", "deposits_usd", "withdrawals_usd", "net_flow_usd", "tvl_usd", "tx_count",
                         "users"]


def pools_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage liquidity logs and daily statistics; publish per-pool daily TVL,
    volume and fees, protocol totals, the efficiency snapshot and a metrics snapshot."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "pools")
    dims = pool_dimension(t.pool_registry, t.token_registry, t.price_quotes)
    syms = symbol_dimension(t.token_registry, t.price_quotes)
    raw = land_raw(t.pool_events, wh, "pool_events")
    liquidity = write_table(pools.stage_liquidity(raw, dims, deduplicated=True), wh, STAGING, "pool_liquidity")
    stats = write_table(pools.stage_stats(t.pool_day_stats, dims, syms), wh, STAGING, "pool_stats")
    tvl = merge_mart(pools.refresh_mart(liquidity), wh, "pool_daily_tvl")
    merge_mart(pools.daily_volume(stats, dims), wh, "pool_daily_volume")
    merge_mart(pools.daily_fees(stats), wh, "pool_daily_fees")
    merge_mart(pools.protocol_tvl(liquidity), wh, "pool_protocol_tvl")
    merge_mart(pools.protocol_volume(stats, dims), wh, "pool_protocol_volume")
    merge_mart(pools.protocol_fees(stats), wh, "pool_protocol_fees")
    eff = write_table(pools.efficiency(liquidity, stats, dims), wh, MARTS, "pool_efficiency")
    summary = pools.summary(liquidity, stats, dims, eff=eff)
    metrics_snapshot({"pool_summary": summary, "pool_efficiency": eff}, {"job": "pools_refresh"},
                     wh.path(MARTS, "metrics_snapshots"), "pools_refresh")
    return tvl.select(*POOLS_REFRESH_COLUMNS)


def swaps_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage swaps with their matched fee logs; publish per-pool, daily and
    pool-daily marts and the summary row. Returns the pool-daily mart."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "swaps")
    dims = pool_dimension(t.pool_registry, t.token_registry, t.price_quotes)
    raw_swaps = land_raw(t.pool_swaps, wh, "pool_swaps")
    raw_events = land_raw(t.pool_events, wh, "pool_events")
    rows = swaps.with_fees(swaps.stage_swaps(raw_swaps, dims, deduplicated=True),
                           swaps.stage_fees(raw_events, dims, deduplicated=True))
    rows = write_table(rows, wh, STAGING, "swaps_with_fees")
    write_table(swaps.pool_metrics(rows), wh, MARTS, "swap_pool_metrics")
    merge_mart(swaps.daily(rows), wh, "swap_daily")
    write_table(swaps.summary(rows), wh, MARTS, "swap_summary")
    return merge_mart(swaps.refresh_mart(rows), wh, "swap_pool_daily").select(
        "pool", "date", "volume_usd", "fees_usd", "swaps", "users")


def vaults_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Classify vault-share transfers and publish daily vault flows and TVL."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "vaults")
    raw = land_raw(t.token_transfers, wh, "token_transfers")
    staged = transfers.stage(raw, token_dimension(t.token_registry, t.price_quotes), transfers.VAULT_SHARES,
                             deduplicated=True)
    classified = write_table(transfers.vault_transfers(staged), wh, STAGING, "vault_transfers")
    return merge_mart(transfers.vault_daily(classified.withColumn("token_type", F.lit("vault_share"))), wh,
                      "vault_daily")


def staking_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of=None) -> DataFrame:
    """Stage stake locks (dropping and counting those without a start) and publish
    the period and epoch summaries. Returns the period summary."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "staking")
    stakes = t.stakes
    write_table(stakes.agg(F.count_if(F.col("initialized_at").isNull()).alias("dropped_without_start")),
                wh, STAGING, "stake_load_report")
    staged = write_table(staking.stage(stakes, token_dimension(t.token_registry, t.price_quotes)), wh, STAGING,
                         "stakes")
    write_table(staking.epoch_summary(staged, as_of), wh, MARTS, "stake_epoch_summary")
    return write_table(staking.period_summary(staged, as_of), wh, MARTS, "stake_period_summary")


def peg_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Price every dollar-pool reserve update and publish the weighted price and status."""
    t = Tables(spark, source_dir)
    wh = Warehouse(spark, warehouse, "peg")
    dpools = peg.dollar_pools(pool_dimension(t.pool_registry, t.token_registry, t.price_quotes))
    raw = land_raw(t.reserve_syncs, wh, "reserve_syncs")
    prices = write_table(peg.price_updates(raw, dpools), wh, STAGING, "peg_prices")
    write_table(peg.report(prices), wh, MARTS, "peg_report")
    w = write_table(peg.weighted_price(prices), wh, MARTS, "peg_weighted_price")
    return w.select("weighted_price", "deviation_pct", "status", F.col("observations").alias("samples"))
