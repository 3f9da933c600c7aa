"""Bridge marts: staged deposits and withdrawals, the event ledger, daily,
weekly and monthly flow and TVL series, per-token and per-wallet metrics,
period comparisons and a health summary.

Deposits are ``AssetsLocked`` logs and withdrawals ``AssetsUnlocked`` logs.
TVL is the running sum of net flow (deposits minus withdrawals) in USD.
Every "n-row" window counts rows of the daily series, not calendar days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.functions.amounts import AMOUNT_TYPE, scale_amount, signed_amount
from flowmart.functions.ratios import change, pct_change, ratio_or_inf, safe_ratio
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date, epoch_to_timestamp, week_ending_sunday
from flowmart.operators import windows as win
from flowmart.operators.aggregates import resample_calendar, top_k_concentration
from flowmart.operators.filters import band_upper, bucket_fixed, dedup_logs, rule_score, stack_roles
from flowmart.operators.joins import lookup_join
from flowmart.operators.quantiles import exact_percentiles
from flowmart.plans.dims import DEFAULT_DECIMALS, token_dimension
from flowmart.session import stored
from flowmart.sources.tables import Tables

DEPOSIT_ENTITY = "AssetsLocked"
WITHDRAWAL_ENTITY = "AssetsUnlocked"
# Destination chain codes of a withdrawal.
CHAIN_NAMES = {"0": "ethereum", "1": "bitcoin"}
# Wallet size segments by total USD, right-closed: (0, 1k], (1k, 10k], (10k, 100k], above.
SEGMENT_EDGES = [0.0, 1_000.0, 10_000.0, 100_000.0, float("inf")]
SEGMENT_LABELS = ["Retail", "Mid", "Large", "Whale"]

STAGING_COLUMNS = [
    "transaction_hash", "log_index", "ts", "date", "type", "symbol", "amount", "amount_usd",
    "depositor", "withdrawer", "withdraw_recipient", "chain_name",
]
ORDER = ["ts", "block_number", "log_index", "transaction_hash"]

def DEP():
    return F.col("type") == "deposit"


def WD():
    return F.col("type") == "withdrawal"


# ---------------------------------------------------------------- staging

def stage(events: DataFrame, tokens: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Typed, priced bridge events, one row per distinct log (pass
    ``deduplicated=True`` for a keyed raw table to skip the key shuffle).

    Beyond the published staging columns it keeps ``block_number``,
    ``token_type``, ``usd`` (USD with unpriced as 0) and ``wallet`` (the
    depositor of a deposit or the withdrawer of a withdrawal).
    """
    ev = (events if deduplicated else dedup_logs(events)).select(
        "transaction_hash", "log_index", "block_number", "timestamp_", "amount", "sender",
        "recipient", "chain",
        F.when(F.col("entity") == DEPOSIT_ENTITY, "deposit")
        .when(F.col("entity") == WITHDRAWAL_ENTITY, "withdrawal").alias("type"),
        normalize_address("token").alias("address"),
    ).where(F.col("type").isNotNull())
    dim = tokens.select("address", "symbol", "token_type", "decimals", "usd_rate")
    j = lookup_join(ev, dim, "address")
    amount = scale_amount("amount", F.coalesce(F.col("decimals"), F.lit(DEFAULT_DECIMALS)))
    chain = F.regexp_replace("chain", r"^\s+|\s+$", "")
    staged = j.select(
        "transaction_hash", "log_index", "block_number",
        epoch_to_timestamp("timestamp_").alias("ts"),
        epoch_to_date("timestamp_").alias("date"),
        "type",
        F.coalesce("symbol", "address").alias("symbol"),
        "token_type",
        amount.alias("amount"),
        (amount.cast("double") * F.col("usd_rate")).alias("amount_usd"),
        F.when(DEP(), normalize_address("recipient")).alias("depositor"),
        F.when(WD(), normalize_address("sender")).alias("withdrawer"),
        F.when(WD(), normalize_address("recipient")).alias("withdraw_recipient"),
        F.when(WD(), F.when(chain == "0", CHAIN_NAMES["0"]).when(chain == "1", CHAIN_NAMES["1"]))
        .alias("chain_name"),
    )
    return staged.withColumn("usd", F.coalesce("amount_usd", F.lit(0.0))).withColumn(
        "wallet", F.coalesce("depositor", "withdrawer")
    )


def staging_table(staged: DataFrame) -> DataFrame:
    return staged.select(*STAGING_COLUMNS)


# ---------------------------------------------------------------- event ledger

def ledger(staged: DataFrame) -> DataFrame:
    """Event-level ledger with signed flow and running TVL in event order."""
    rows = staged.select(
        "transaction_hash", "log_index", "ts", "block_number", "type",
        F.when(DEP(), F.col("usd")).otherwise(-F.col("usd")).alias("net_flow"),
        F.when(DEP(), F.col("usd")).otherwise(F.lit(0.0)).alias("deposit_usd"),
        F.when(WD(), F.col("usd")).otherwise(F.lit(0.0)).alias("withdrawal_usd"),
        F.col("usd").alias("volume"),
    )
    out = win.ordered_running_sum(rows, "net_flow", ORDER, "tvl")
    return out.select("transaction_hash", "log_index", "ts", "type", "net_flow",
                      "deposit_usd", "withdrawal_usd", "volume", "tvl")


# ---------------------------------------------------------------- daily series

def daily_base(staged: DataFrame) -> DataFrame:
    """Per date with a log: USD per side (unpriced 0), counts and distinct wallets per side."""
    return staged.groupBy("date").agg(
        F.coalesce(F.sum(F.when(DEP(), F.col("usd"))), F.lit(0.0)).alias("deposits_usd"),
        F.coalesce(F.sum(F.when(WD(), F.col("usd"))), F.lit(0.0)).alias("withdrawals_usd"),
        F.count_if(DEP()).alias("deposit_count"),
        F.count_if(WD()).alias("withdrawal_count"),
        F.count_distinct("depositor").alias("deposit_users"),
        F.count_distinct("withdrawer").alias("withdrawal_users"),
    ).withColumn("volume_usd", F.col("deposits_usd") + F.col("withdrawals_usd")).withColumn(
        "net_flow_usd", F.col("deposits_usd") - F.col("withdrawals_usd")
    )


def with_tvl(daily: DataFrame) -> DataFrame:
    return daily.withColumn("tvl_usd", win.running_total("net_flow_usd", "date"))


def daily_overall(staged: DataFrame) -> DataFrame:
    """Daily flows and TVL in USD with moving means, cumulative sides and changes."""
    d = with_tvl(daily_base(staged))
    prev_tvl = win.lagged("tvl_usd", 1, "date")
    cols = [
        "date", "deposits_usd", "withdrawals_usd", "deposit_count", "withdrawal_count",
        "deposit_users", "withdrawal_users", "volume_usd", "net_flow_usd",
        safe_ratio("deposits_usd", "withdrawals_usd").alias("flow_ratio"),
    ]
    for n in (7, 30):
        for c, name in (("deposits_usd", "deposits"), ("withdrawals_usd", "withdrawals"),
                        ("volume_usd", "volume"), ("net_flow_usd", "net_flow")):
            cols.append(win.rolling_mean(c, n, "date").alias(f"{name}_ma{n}"))
    cols += [
        win.running_total("deposits_usd", "date").alias("cumulative_deposits"),
        win.running_total("withdrawals_usd", "date").alias("cumulative_withdrawals"),
        "tvl_usd",
        (F.col("tvl_usd") - prev_tvl).alias("tvl_change"),
        pct_change("tvl_usd", prev_tvl).alias("tvl_pct_change"),
        safe_ratio("volume_usd", F.col("deposit_count") + F.col("withdrawal_count")).alias("avg_size"),
        win.rolling_stddev("volume_usd", 7, "date").alias("volume_std7"),
    ]
    return d.select(*cols)


def daily_tvl(staged: DataFrame) -> DataFrame:
    """Daily TVL mart with flows, counts, wallets, count ratio, changes, peak,
    drawdown and strict moving means of net flow."""
    d = with_tvl(daily_base(staged))
    prev = win.lagged("tvl_usd", 1, "date")
    high = win.running_max("tvl_usd", "date")
    return d.select(
        "date",
        F.col("deposits_usd").alias("deposits"),
        F.col("withdrawals_usd").alias("withdrawals"),
        F.col("net_flow_usd").alias("net_flow"),
        F.col("tvl_usd").alias("tvl"),
        "deposit_count", "withdrawal_count",
        F.col("deposit_users").alias("deposit_wallets"),
        F.col("withdrawal_users").alias("withdrawal_wallets"),
        ratio_or_inf("deposit_count", "withdrawal_count").alias("count_ratio"),
        (F.col("tvl_usd") - prev).alias("tvl_change"),
        change("tvl_usd", prev).alias("tvl_pct_change"),
        high.alias("tvl_high"),
        safe_ratio(F.col("tvl_usd") - high, high).alias("drawdown"),
        win.rolling_mean_strict("net_flow_usd", 7, "date").alias("net_flow_ma7"),
        win.rolling_mean_strict("net_flow_usd", 30, "date").alias("net_flow_ma30"),
    )


def daily_volume(staged: DataFrame) -> DataFrame:
    """Daily volume with strict 7/30-row means, fractional changes and a flag for
    days strictly above the interpolated 90th percentile of daily volume."""
    d = daily_base(staged).select("date", F.col("volume_usd").alias("volume"))
    d = d.withColumn("volume_ma7", win.rolling_mean_strict("volume", 7, "date")).withColumn(
        "volume_ma30", win.rolling_mean_strict("volume", 30, "date"))
    p90 = d.agg(F.percentile("volume", 0.9).alias("_p90"))
    out = d.crossJoin(F.broadcast(p90))
    return out.select(
        "date", "volume", "volume_ma7", "volume_ma30",
        change("volume", win.lagged("volume", 1, "date")).alias("volume_change"),
        change("volume_ma7", win.lagged("volume_ma7", 1, "date")).alias("ma7_change"),
        change("volume_ma30", win.lagged("volume_ma30", 1, "date")).alias("ma30_change"),
        F.coalesce(F.col("volume") > F.col("_p90"), F.lit(False)).alias("is_significant_volume"),
    )


def daily_refresh_mart(staged: DataFrame) -> DataFrame:
    """The published daily mart: flows, counts, volume, net flow, TVL and wallets per side."""
    d = with_tvl(daily_base(staged))
    return d.select(
        "date", "deposits_usd", "withdrawals_usd", "deposit_count", "withdrawal_count",
        "volume_usd", "net_flow_usd", "tvl_usd",
        F.col("deposit_users").alias("deposit_wallets"),
        F.col("withdrawal_users").alias("withdrawal_wallets"),
    )


def daily_flows(staged: DataFrame) -> DataFrame:
    """The compact daily mart: USD per side, net flow and running TVL."""
    return with_tvl(daily_base(staged)).select(
        "date", "deposits_usd", "withdrawals_usd", "net_flow_usd", "tvl_usd")


def daily_by_token(staged: DataFrame) -> DataFrame:
    """Per date and symbol: USD and native flows per side, counts and running TVL per token."""
    zero_dec = F.lit(0).cast("decimal(38,18)")
    nat = F.coalesce("amount", zero_dec)
    d = staged.groupBy("date", "symbol").agg(
        F.coalesce(F.sum(F.when(DEP(), F.col("usd"))), F.lit(0.0)).alias("deposits_usd"),
        F.coalesce(F.sum(F.when(WD(), F.col("usd"))), F.lit(0.0)).alias("withdrawals_usd"),
        F.coalesce(F.sum(F.when(DEP(), nat)), zero_dec).alias("deposits_native"),
        F.coalesce(F.sum(F.when(WD(), nat)), zero_dec).alias("withdrawals_native"),
        F.count_if(DEP()).alias("deposit_count"),
        F.count_if(WD()).alias("withdrawal_count"),
        # a sum of signed amounts keeps the 18th decimal, a difference of sums does not
        F.coalesce(F.sum(F.when(DEP(), nat).when(WD(), -nat)), zero_dec).alias("net_flow_native"),
    )
    d = d.withColumn("net_flow_usd", F.col("deposits_usd") - F.col("withdrawals_usd"))
    return d.select(
        "date", "symbol", "deposits_usd", "withdrawals_usd", "deposits_native",
        "withdrawals_native", "deposit_count", "withdrawal_count", "net_flow_usd",
        "net_flow_native",
        (F.col("deposits_usd") + F.col("withdrawals_usd")).alias("volume_usd"),
        win.running_total("net_flow_usd", "date", "symbol").alias("tvl_usd"),
        win.running_total("net_flow_native", "date", "symbol").cast("decimal(38,18)").alias("tvl_native"),
    )


def weekly(staged: DataFrame) -> DataFrame:
    """Monday-Sunday weeks labelled by the closing Sunday, gaps filled, TVL carried."""
    d = with_tvl(daily_base(staged)).withColumn(
        "tx_count", F.col("deposit_count") + F.col("withdrawal_count"))
    r = resample_calendar(d, "date", "week_sun_end",
                          ["deposits_usd", "withdrawals_usd", "volume_usd", "tx_count"], ["tvl_usd"])
    prev_v, prev_t = win.lagged("volume_usd", 1, "_bucket"), win.lagged("tvl_usd", 1, "_bucket")
    return r.select(
        F.col("_bucket").alias("week_end"), "deposits_usd", "withdrawals_usd", "volume_usd",
        "tx_count", "tvl_usd",
        pct_change("volume_usd", prev_v).alias("volume_change"),
        pct_change("tvl_usd", prev_t).alias("tvl_change"),
        (F.col("volume_usd") / 7.0).alias("volume_per_day"),
    )


def monthly(staged: DataFrame) -> DataFrame:
    """Calendar months labelled by their last day, gaps filled, TVL carried."""
    d = with_tvl(daily_base(staged)).withColumn(
        "tx_count", F.col("deposit_count") + F.col("withdrawal_count"))
    r = resample_calendar(d, "date", "month",
                          ["deposits_usd", "withdrawals_usd", "volume_usd", "tx_count"], ["tvl_usd"])
    prev_v, prev_t = win.lagged("volume_usd", 1, "_bucket"), win.lagged("tvl_usd", 1, "_bucket")
    return r.select(
        F.col("_bucket").alias("month_end"), "deposits_usd", "withdrawals_usd", "volume_usd",
        "tx_count", "tvl_usd",
        pct_change("volume_usd", prev_v).alias("volume_change"),
        pct_change("tvl_usd", prev_t).alias("tvl_change"),
    )


def token_flows_weekly(events: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per token and week (Monday to Sunday, labelled by its Sunday): native flows, log counts
    and running TVL, from the token's first week with a log to the last week with any.

    Unreadable amounts add 0, but their logs count. Sums are exact to 18 decimals."""
    logs = dedup_logs(events.where(F.col("entity").isin(DEPOSIT_ENTITY, WITHDRAWAL_ENTITY))).select(
        F.when(F.col("entity") == DEPOSIT_ENTITY, "deposit").otherwise("withdrawal").alias("type"),
        normalize_address("token").alias("address"), "amount", week_ending_sunday(epoch_to_date("timestamp_")).alias("week_end"))
    priced = lookup_join(logs, tokens.select("address", "symbol", "decimals"), "address")
    value = signed_amount("amount", F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)))
    # each figure is one sum, since adding two sums would lose the last decimal
    sums = {"deposits": F.when(DEP(), F.col("value")), "withdrawals": F.when(WD(), F.col("value")),
            "net_flow": F.when(DEP(), F.col("value")).otherwise(-F.col("value")), "volume": F.col("value")}
    weeks = (priced.select(F.coalesce("symbol", "address").alias("symbol"), "week_end", "type", value.alias("value"))
             .groupBy("symbol", "week_end").agg(*[F.sum(c).cast(AMOUNT_TYPE).alias(n) for n, c in sums.items()],
                                                F.count_if(DEP()).alias("deposit_count"), F.count_if(WD()).alias("withdrawal_count")))
    last = weeks.agg(F.max("week_end").alias("last"))
    every = weeks.groupBy("symbol").agg(F.min("week_end").alias("first")).crossJoin(F.broadcast(last)).select(
        "symbol", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    filled = every.join(weeks, ["symbol", "week_end"], "left").select(
        "symbol", "week_end", *[F.coalesce(c, F.lit(0)).cast(weeks.schema[c].dataType).alias(c) for c in weeks.columns[2:]])
    return filled.withColumn("tvl", win.running_total("net_flow", "week_end", "symbol").cast(AMOUNT_TYPE))


# ---------------------------------------------------------------- summaries

def _anchor(staged: DataFrame) -> DataFrame:
    return staged.agg(F.max("date").alias("_d"))



def summary(staged: DataFrame) -> DataFrame:
    """One row anchored on the latest data date."""
    active = wallet_days(staged)
    d = with_tvl(active.groupBy("date").agg(
        F.sum("volume_usd").alias("volume_usd"), F.sum("net_flow_usd").alias("net_flow_usd"), F.sum("tx").alias("tx")))
    d = d.withColumn("_lag7", win.lagged("tvl_usd", 7, "date")).withColumn(
        "_lag30", win.lagged("tvl_usd", 30, "date"))
    day = d.agg(
        F.max("date").alias("as_of"),
        F.min("date").alias("_first"),
        F.max_by("tvl_usd", "date").alias("tvl"),
        F.max("tvl_usd").alias("tvl_high"),
        F.max_by("_lag7", "date").alias("_tvl_lag7"),
        F.max_by("_lag30", "date").alias("_tvl_lag30"),
        F.sum("volume_usd").alias("volume_all"),
        F.sum("tx").alias("tx_all"),
    )
    dd = d.crossJoin(F.broadcast(day.select("as_of", "tvl_high")))
    periods = dd.agg(
        F.min(F.when(F.col("tvl_usd") == F.col("tvl_high"), F.col("date"))).alias("tvl_high_date"),
        *[F.coalesce(F.sum(F.when(cond, F.col("volume_usd"))), F.lit(0.0)).alias(f"volume_{p}")
          for p, cond in _period_filters("date", "as_of")],
        *[F.coalesce(F.sum(F.when(cond, F.col("tx"))), F.lit(0)).cast("long").alias(f"tx_{p}")
          for p, cond in _period_filters("date", "as_of")],
    )
    last_seen = active.where(F.col("wallet").isNotNull()).groupBy("wallet").agg(
        F.max("date").alias("_last"))
    users = last_seen.crossJoin(F.broadcast(day.select("as_of"))).agg(
        *[F.count_if(cond).alias(f"users_{p}") for p, cond in _period_filters("_last", "as_of")],
        F.count(F.lit(1)).alias("users_all"),
    )
    one = day.crossJoin(periods).crossJoin(users)
    return one.select(
        "as_of", "tvl", "tvl_high", "tvl_high_date",
        pct_change("tvl", "tvl_high").alias("pct_from_high"),
        "volume_24h", "volume_7d", "volume_30d", "volume_all",
        "tx_24h", "tx_7d", "tx_30d", "tx_all",
        "users_24h", "users_7d", "users_30d", "users_all",
        F.coalesce(pct_change(F.col("tvl"), F.col("_tvl_lag7")), F.lit(0.0)).alias("tvl_growth_7"),
        F.coalesce(pct_change(F.col("tvl"), F.col("_tvl_lag30")), F.lit(0.0)).alias("tvl_growth_30"),
        (F.col("volume_all") / F.greatest(F.datediff("as_of", "_first"), F.lit(1))).alias("volume_per_day"),
    )


def wallet_days(staged: DataFrame) -> DataFrame:
    """Per date and wallet (null for logs without one): logs, USD volume and net flow. Stored, so
    that the events are read once for daily figures and wallets alike."""
    return stored(staged.groupBy("date", "wallet").agg(
        F.count("*").alias("tx"), F.sum("usd").alias("volume_usd"), F.sum(F.when(DEP(), F.col("usd")).otherwise(-F.col("usd"))).alias("net_flow_usd")))


def _period_filters(date_col: str, anchor: str):
    d, a = F.col(date_col), F.col(anchor)
    return [
        ("24h", d == a),
        ("7d", d >= F.date_sub(a, 7)),
        ("30d", d >= F.date_sub(a, 30)),
    ]


def _token_types(staged: DataFrame) -> DataFrame:
    return staged.groupBy("symbol").agg(F.max("token_type").alias("token_type"))


def token_summary(staged: DataFrame) -> DataFrame:
    """Per symbol: totals, counts, users, mean sizes, first/last date and volume share."""
    zero_dec = F.lit(0).cast("decimal(38,18)")
    nat = F.coalesce("amount", zero_dec)
    per = staged.groupBy("symbol").agg(
        F.coalesce(F.max("token_type"), F.lit("unknown")).alias("token_type"),
        F.coalesce(F.sum(F.when(DEP(), F.col("usd"))), F.lit(0.0)).alias("deposits_usd"),
        F.coalesce(F.sum(F.when(WD(), F.col("usd"))), F.lit(0.0)).alias("withdrawals_usd"),
        F.coalesce(F.sum(F.when(DEP(), nat)), zero_dec).alias("deposits_native"),
        F.coalesce(F.sum(F.when(WD(), nat)), zero_dec).alias("withdrawals_native"),
        F.count_if(DEP()).alias("deposit_count"),
        F.count_if(WD()).alias("withdrawal_count"),
        F.count_distinct("wallet").alias("users"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    per = per.withColumn("_vol", F.col("deposits_usd") + F.col("withdrawals_usd"))
    total = per.agg(F.sum("_vol").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "symbol", "token_type", "deposits_usd", "withdrawals_usd", "deposits_native",
        "withdrawals_native", "deposit_count", "withdrawal_count", "users",
        safe_ratio("deposits_usd", "deposit_count").alias("avg_deposit_usd"),
        safe_ratio("withdrawals_usd", "withdrawal_count").alias("avg_withdrawal_usd"),
        "first_date", "last_date",
        F.datediff("last_date", "first_date").alias("days_active"),
        (safe_ratio("_vol", "_total") * 100.0).alias("volume_share"),
    )


def top_tokens(staged: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` symbols with the largest USD volume; ties by symbol."""
    per = staged.groupBy("symbol").agg(F.sum("usd").alias("volume_usd"))
    w = Window.orderBy(F.col("volume_usd").desc(), F.col("symbol").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "rank", "symbol", "volume_usd")


def user_metrics(staged: DataFrame, as_of=None) -> DataFrame:
    """Per wallet in any role: totals, dates, activity counts per role, recency and segment.

    ``as_of`` (a date or ISO text) defaults to the latest data date.
    """
    roles = stack_roles(
        staged, {"depositor": "depositor", "withdrawer": "withdrawer",
                 "withdraw_recipient": "withdraw_recipient"},
        keep=["date", "usd"],
    )
    per_role = roles.groupBy("wallet", "role").agg(
        F.sum("usd").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max("usd").alias("_max"),
        F.min("date").alias("_first"), F.max("date").alias("_last"),
    )
    per = per_role.groupBy("wallet").agg(
        F.sum("_sum").alias("total_usd"), F.sum("_n").alias("tx_count"),
        F.max("_max").alias("max_usd"), F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("role", "_n")))).alias("activity"),
    )
    anchor = (_anchor(staged) if as_of is None
              else staged.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_d")))
    return per.crossJoin(F.broadcast(anchor)).select(
        "wallet", "total_usd",
        (F.col("total_usd") / F.col("tx_count")).alias("avg_usd"),
        "tx_count", "max_usd", "first_date", "last_date",
        F.datediff("last_date", "first_date").alias("days_active"),
        "activity",
        (F.col("last_date") >= F.date_sub("_d", 30)).alias("active_30d"),
        bucket_fixed("total_usd", SEGMENT_EDGES, SEGMENT_LABELS).alias("segment"),
    )


def user_segments(staged: DataFrame) -> DataFrame:
    """Wallet counts and USD totals per size segment; all four segments always appear."""
    users = user_metrics(staged).where(F.col("segment").isNotNull())
    per = users.groupBy("segment").agg(
        F.count(F.lit(1)).alias("wallets"), F.sum("total_usd").alias("total_usd"))
    spark = staged.sparkSession
    bands = spark.createDataFrame([(s, i) for i, s in enumerate(SEGMENT_LABELS)], "segment string, _o int")
    return F.broadcast(bands).join(per, "segment", "left").select(
        "segment", F.coalesce("wallets", F.lit(0)).cast("long").alias("wallets"),
        F.coalesce("total_usd", F.lit(0.0)).alias("total_usd"), "_o",
    ).orderBy("_o").drop("_o")


def token_users(staged: DataFrame, top_k: int = 10) -> DataFrame:
    """Per symbol with deposits: depositors, mean and exact median of per-depositor
    totals, and the share of the token's deposit USD held by its ``top_k`` largest deposits."""
    deps = stored(staged.where(DEP()).select("symbol", "depositor", "usd", "transaction_hash", "log_index"))
    per_user = deps.where(F.col("depositor").isNotNull()).groupBy("symbol", "depositor").agg(
        F.sum("usd").alias("_tot"))
    stats = per_user.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("users"), F.avg("_tot").alias("avg_user_usd")).join(
        exact_percentiles(per_user, "_tot", {"median_user_usd": 0.5}, group=["symbol"]), "symbol", "left")
    conc = top_k_concentration(deps, "usd", top_k, ["transaction_hash", "log_index"],
                               partition=["symbol"], out="top10_share")
    return conc.join(stats, "symbol", "left").select(
        "symbol", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        "avg_user_usd", "median_user_usd", "top10_share")


def health(staged: DataFrame) -> DataFrame:
    """One-row health indicators and a rule-based risk level."""
    d = stored(with_tvl(daily_base(staged)))
    prev = win.lagged("tvl_usd", 1, "date")
    d = d.withColumn("_pct", pct_change("tvl_usd", prev)).withColumn(
        "_ma7", win.rolling_mean("volume_usd", 7, "date")).withColumn(
        "_ma30", win.rolling_mean("volume_usd", 30, "date")).withColumn(
        "_from_end", F.row_number().over(Window.orderBy(F.col("date").desc())))
    last30 = d.where(F.col("_from_end") <= 30).withColumn(
        "_peak", win.running_max("tvl_usd", "date")).withColumn(
        "_dd", safe_ratio(F.col("tvl_usd") - F.col("_peak"), F.col("_peak")))
    n = d.agg(F.count(F.lit(1)).alias("_n"),
              F.max_by("_ma7", "date").alias("_m7"), F.max_by("_ma30", "date").alias("_m30"),
              F.sum(F.when(F.col("_from_end") <= 7, F.col("withdrawals_usd"))).alias("_w7"),
              F.sum(F.when(F.col("_from_end") <= 7, F.col("deposits_usd"))).alias("_d7"))
    s30 = last30.agg(F.stddev_samp("_pct").alias("_vol"),
                     (F.abs(F.min("_dd")) * 100.0).alias("_mdd"))
    streak = win.trailing_streak(d, F.col("net_flow_usd") < 0, "date")
    events = staged.agg(F.max("usd").alias("largest_tx_usd"))
    top = top_k_concentration(staged, "usd", 10, ["transaction_hash", "log_index"], out="top10_share")
    one = n.crossJoin(s30).crossJoin(streak).crossJoin(events).crossJoin(top)
    enough30 = F.col("_n") >= 30
    one = one.select(
        F.when(enough30, F.coalesce("_vol", F.lit(0.0))).otherwise(F.lit(0.0)).alias("volatility"),
        F.when(enough30, F.coalesce("_mdd", F.lit(0.0))).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.when(enough30, F.col("_m7") - F.col("_m30")).otherwise(F.lit(0.0)).alias("momentum"),
        F.when((F.col("_n") >= 7) & (F.col("_d7") > 0), F.col("_w7") / F.col("_d7"))
        .otherwise(F.lit(0.0)).alias("outflow_ratio"),
        F.col("streak").cast("long").alias("outflow_streak"),
        "largest_tx_usd", "top10_share",
    )
    score = rule_score([
        (F.col("volatility") > 15, 2), (F.col("outflow_streak") > 3, 2),
        (F.col("top10_share") > 50, 1), (F.col("outflow_ratio") > 1.2, 1),
    ])
    one = one.withColumn("score", score.cast("int"))
    return one.withColumn("risk", band_upper("score", [2, 4], ["LOW", "MEDIUM", "HIGH"]))


PERIODS = ["24h", "7d", "30d", "all"]


def _period_frames(date_col: str, anchor: str):
    """(period, current-period condition, previous-period condition or None)."""
    d, a = F.col(date_col), F.col(anchor)
    return [
        ("24h", d == a, d == F.date_sub(a, 1)),
        ("7d", d >= F.date_sub(a, 7), (d >= F.date_sub(a, 14)) & (d < F.date_sub(a, 7))),
        ("30d", d >= F.date_sub(a, 30), (d >= F.date_sub(a, 60)) & (d < F.date_sub(a, 30))),
        ("all", F.lit(True), None),
    ]


def period_comparison(staged: DataFrame) -> DataFrame:
    """Per period and measure (deposits, withdrawals, net): count and USD against the
    previous period, with the percent change of USD over the absolute previous value."""
    d = daily_base(staged)
    d = d.crossJoin(F.broadcast(d.agg(F.max("date").alias("_d"))))
    aggs = []
    for p, cur, prev in _period_frames("date", "_d"):
        for tag, cond in (("cur", cur), ("prev", prev)):
            if cond is None:
                continue
            aggs += [
                F.coalesce(F.sum(F.when(cond, F.col("deposit_count"))), F.lit(0)).alias(f"{p}_{tag}_dc"),
                F.coalesce(F.sum(F.when(cond, F.col("withdrawal_count"))), F.lit(0)).alias(f"{p}_{tag}_wc"),
                F.coalesce(F.sum(F.when(cond, F.col("deposits_usd"))), F.lit(0.0)).alias(f"{p}_{tag}_du"),
                F.coalesce(F.sum(F.when(cond, F.col("withdrawals_usd"))), F.lit(0.0)).alias(f"{p}_{tag}_wu"),
            ]
    one = d.agg(*aggs)
    rows = []
    for p, _, prev in _period_frames("date", "_d"):
        for m in ("deposits", "withdrawals", "net"):
            def pick(tag):
                dc, wc = F.col(f"{p}_{tag}_dc"), F.col(f"{p}_{tag}_wc")
                du, wu = F.col(f"{p}_{tag}_du"), F.col(f"{p}_{tag}_wu")
                if m == "deposits":
                    return dc, du
                if m == "withdrawals":
                    return wc, wu
                return dc - wc, du - wu
            cc, cu = pick("cur")
            if prev is None:
                pc, pu = F.lit(None).cast("long"), F.lit(None).cast("double")
            else:
                pc, pu = pick("prev")
            rows.append(F.struct(F.lit(p).alias("period"), F.lit(m).alias("measure"),
                                 cc.cast("long").alias("count"), cu.cast("double").alias("usd"),
                                 pc.cast("long").alias("prev_count"), pu.cast("double").alias("prev_usd")))
    out = one.select(F.inline(F.array(*rows)))
    return out.withColumn("pct_change_usd", pct_change("usd", "prev_usd", absolute_base=True))


def active_users(staged: DataFrame) -> DataFrame:
    """Distinct wallets (both roles) active per period against the previous period.

    Each wallet is reduced to one row of period flags first, so no distinct
    count is repeated per period.
    """
    active = wallet_days(staged)
    wd = active.where(F.col("wallet").isNotNull()).select("wallet", "date")
    anchor = active.agg(F.max("date").alias("_d"))
    flagged = wd.crossJoin(F.broadcast(anchor))
    frames = [f for f in _period_frames("date", "_d") if f[0] != "all"]
    per_wallet = flagged.groupBy("wallet").agg(
        *[F.max(cur).alias(f"{p}_cur") for p, cur, _ in frames],
        *[F.max(prev).alias(f"{p}_prev") for p, _, prev in frames],
    )
    counts = per_wallet.agg(
        *[F.count_if(F.col(f"{p}_cur")).alias(f"{p}_cur") for p, _, _ in frames],
        *[F.count_if(F.col(f"{p}_prev")).alias(f"{p}_prev") for p, _, _ in frames],
    )
    rows = [F.struct(F.lit(p).alias("period"), F.col(f"{p}_cur").alias("active"),
                     F.col(f"{p}_prev").alias("prev_active")) for p, _, _ in frames]
    return counts.select(F.inline(F.array(*rows))).withColumn(
        "pct_change", pct_change("active", "prev_active"))


# ---------------------------------------------------------------- entry points (spark, source_dir)

def staged_from(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return stage(t.bridge_events, token_dimension(t.token_registry, t.price_quotes))


def staging_from(spark, source_dir):
    return staging_table(staged_from(spark, source_dir))


def ledger_from(spark, source_dir):
    return ledger(staged_from(spark, source_dir))


def daily_tvl_from(spark, source_dir):
    return daily_tvl(staged_from(spark, source_dir))


def daily_volume_from(spark, source_dir):
    return daily_volume(staged_from(spark, source_dir))


def daily_overall_from(spark, source_dir):
    return daily_overall(staged_from(spark, source_dir))


def daily_by_token_from(spark, source_dir):
    return daily_by_token(staged_from(spark, source_dir))


def summary_from(spark, source_dir):
    return summary(staged_from(spark, source_dir))


def token_summary_from(spark, source_dir):
    return token_summary(staged_from(spark, source_dir))


def top_tokens_from(spark, source_dir):
    return top_tokens(staged_from(spark, source_dir))


def user_metrics_from(spark, source_dir):
    return user_metrics(staged_from(spark, source_dir))


def user_segments_from(spark, source_dir):
    return user_segments(staged_from(spark, source_dir))


def token_users_from(spark, source_dir):
    return token_users(staged_from(spark, source_dir))


def health_from(spark, source_dir):
    return health(staged_from(spark, source_dir))


def period_comparison_from(spark, source_dir):
    return period_comparison(staged_from(spark, source_dir))


def active_users_from(spark, source_dir):
    return active_users(staged_from(spark, source_dir))


def weekly_from(spark, source_dir):
    return weekly(staged_from(spark, source_dir))


def token_flows_weekly_from(spark, source_dir):
    t = Tables(spark, source_dir)
    return token_flows_weekly(t.bridge_events, token_dimension(t.token_registry, t.price_quotes))


def monthly_from(spark, source_dir):
    return monthly(staged_from(spark, source_dir))
