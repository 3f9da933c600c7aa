"""Lending marts: staged loan state logs and liquidations, open positions with
risk bands, adjustments, daily loan activity and borrowing summaries.

Each loan (trove) log carries the borrower's whole position after the action,
not a delta; the newest log of a borrower is its current state. Operation codes:
0 opens, 1 closes, 2 adjusts, 3 refinances. Amounts have 18 decimals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import scale_amount, trimmed
from flowmart.functions.ratios import change, finite_or_zero, safe_ratio
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date, epoch_to_timestamp
from flowmart.operators import windows as win
from flowmart.operators.aggregates import resample_calendar
from flowmart.operators.filters import band_upper, dedup_logs, latest_per_key, multi_label
from flowmart.operators.joins import exclude_keys
from flowmart.operators.quantiles import exact_percentiles
from flowmart.plans.dims import token_dimension
from flowmart.session import stored
from flowmart.sources.tables import Tables

OPEN, CLOSE, ADJUST, REFINANCE = 0, 1, 2, 3
LOAN_DECIMALS = 18
# Collateral is bitcoin: its USD price is the snapshot price of this symbol.
COLLATERAL_SYMBOL = "BTC"
# Minimum collateral ratio; the buffer is the ratio above it.
MIN_COLLATERAL_RATIO = 1.3
# Risk bands by liquidation buffer (upper limits, inclusive): Critical <= 0, High <= 0.1, Medium <= 0.3, else Low.
RISK_LIMITS = [0.0, 0.1, 0.3]
RISK_BANDS = ["Critical", "High", "Medium", "Low"]
ORDER = ["ts", "block_number", "log_index"]

STAGING_COLUMNS = [
    "transaction_hash", "log_index", "ts", "date", "borrower", "operation", "principal", "coll",
    "stake", "interest", "coll_usd", "coll_ratio", "count",
]


def collateral_price(tokens: DataFrame, symbol: str = COLLATERAL_SYMBOL) -> DataFrame:
    """One row ``(btc_usd)``: the snapshot price of the collateral token."""
    return tokens.where(F.col("symbol") == symbol).agg(F.max("usd_rate").alias("btc_usd"))


def coll_ratio(coll_usd, principal):
    """coll_usd / principal: 0 when both are 0, null when only principal is 0 or either is null."""
    p = F.col(principal).cast("double") if isinstance(principal, str) else principal.cast("double")
    c = F.col(coll_usd) if isinstance(coll_usd, str) else coll_usd
    return F.when((p == 0) & (c == 0), F.lit(0.0)).when(p != 0, c / p)


def stage_loans(updates: DataFrame, price: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per distinct loan log with codes 0-3, scaled amounts and collateral value."""
    u = dedup_logs(updates, deduplicated=deduplicated)
    op = trimmed("operation")
    u = u.select(
        "transaction_hash", "log_index", "block_number",
        epoch_to_timestamp("timestamp_").alias("ts"),
        epoch_to_date("timestamp_").alias("date"),
        normalize_address("borrower").alias("borrower"),
        F.when(op.isin("0", "1", "2", "3"), op.cast("int")).alias("operation"),
        *[scale_amount(c, LOAN_DECIMALS).alias(c) for c in ("principal", "coll", "stake", "interest")],
    ).where(F.col("operation").isNotNull())
    u = u.crossJoin(F.broadcast(price))
    cu = F.col("coll").cast("double") * F.col("btc_usd")
    return u.withColumn("coll_usd", cu).withColumn("coll_ratio", coll_ratio(cu, "principal")).withColumn(
        "count", F.lit(1).cast("long")).drop("btc_usd")


def stage_liquidations(liquidations: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per liquidated loan with scaled debt, collateral, principal and interest."""
    l = dedup_logs(liquidations, deduplicated=deduplicated)
    return l.select(
        "transaction_hash", "log_index",
        epoch_to_date("timestamp_").alias("date"),
        normalize_address("borrower").alias("borrower"),
        scale_amount("debt", LOAN_DECIMALS).alias("debt"),
        scale_amount("coll", LOAN_DECIMALS).alias("coll"),
        scale_amount("liquidated_principal", LOAN_DECIMALS).alias("principal"),
        scale_amount("liquidated_interest", LOAN_DECIMALS).alias("interest"),
    )


def latest_states(loans: DataFrame) -> DataFrame:
    """Each borrower's newest loan log."""
    return latest_per_key(loans, ["borrower"], ORDER)


def open_positions(loans: DataFrame, liquidations: DataFrame) -> DataFrame:
    """Borrowers whose newest log is not a close and who were never liquidated
    (even if they reopened later), with buffer over the minimum ratio and risk band."""
    latest = latest_states(loans).where(F.col("operation") != CLOSE)
    open_ = exclude_keys(latest, liquidations.select("borrower"), "borrower")
    buffer = F.col("coll_ratio") - F.lit(MIN_COLLATERAL_RATIO)
    return open_.select(
        "borrower", F.col("date").alias("last_date"), "operation", "principal", "coll", "interest",
        "coll_usd", "coll_ratio", buffer.alias("liquidation_buffer"),
        band_upper(buffer, RISK_LIMITS, RISK_BANDS).alias("risk"),
    )


def risk_distribution(positions: DataFrame) -> DataFrame:
    """Open loans per risk band; all four bands always appear."""
    per = positions.where(F.col("risk").isNotNull()).groupBy(F.col("risk").alias("band")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal").alias("principal"),
        F.sum("coll").alias("coll"), F.avg("liquidation_buffer").alias("avg_buffer"))
    spark = positions.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(RISK_BANDS)], "band string, _o int")
    zero = F.lit(0).cast("decimal(38,18)")
    return F.broadcast(bands).join(per, "band", "left").orderBy("_o").select(
        "band", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("principal", zero).cast("decimal(38,18)").alias("principal"),
        F.coalesce("coll", zero).cast("decimal(38,18)").alias("coll"), "avg_buffer")


def system_summary(loans: DataFrame, liquidations: DataFrame, positions: DataFrame,
                   price: DataFrame) -> DataFrame:
    """One row: all-time borrowing, closes, open loans, liquidation totals and the
    total collateral ratio of open positions (percent)."""
    is_open = F.col("operation") == OPEN
    a = loans.agg(
        F.sum(F.when(is_open, F.col("principal"))).alias("total_borrowed"),
        F.count_if(is_open).alias("loans"),
        F.count_distinct(F.when(is_open, F.col("borrower"))).alias("borrowers"),
        F.count_if(F.col("operation") == CLOSE).alias("closes"),
    )
    b = liquidations.agg(F.count(F.lit(1)).alias("liquidations"),
                         F.sum("debt").alias("liquidated_debt"), F.sum("coll").alias("liquidated_coll"))
    c = positions.agg(F.count(F.lit(1)).alias("open_loans"), F.sum("coll").alias("_coll"),
                      F.sum(F.col("principal") + F.col("interest")).alias("_debt"))
    one = a.crossJoin(b).crossJoin(c).crossJoin(price)
    return one.select(
        F.col("total_borrowed").cast("decimal(38,18)").alias("total_borrowed"), "loans", "borrowers",
        "closes", "open_loans", "liquidations",
        F.col("liquidated_debt").cast("decimal(38,18)").alias("liquidated_debt"),
        F.col("liquidated_coll").cast("decimal(38,18)").alias("liquidated_coll"),
        (safe_ratio(F.col("_coll").cast("double") * F.col("btc_usd"), "_debt") * 100.0).alias("tcr"),
    )


def adjustments(loans: DataFrame, liquidations: DataFrame) -> DataFrame:
    """Adjustments of never-liquidated borrowers against their first adjustment:
    type 1 principal up, 2 collateral up, 3 collateral down, 4 principal down.

    The baseline is an aggregate per borrower (map-side combinable), joined back,
    instead of a window over each borrower's whole history.
    """
    adj = exclude_keys(loans.where(F.col("operation") == ADJUST), liquidations.select("borrower"), "borrower")
    order = F.struct(*[F.col(c) for c in ORDER])
    base = adj.groupBy("borrower").agg(
        F.min(order).alias("_first"),
        F.min_by("principal", F.when(F.col("principal").isNotNull(), order)).alias("principal_initial"),
        F.min_by("coll", F.when(F.col("coll").isNotNull(), order)).alias("coll_initial"),
    )
    j = adj.join(base, "borrower").where(order != F.col("_first"))
    p, c = F.col("principal"), F.col("coll")
    pi, ci = F.col("principal_initial"), F.col("coll_initial")
    labelled = multi_label(j, [(p > pi, 1), (c > ci, 2), (p < pi, 4), (c < ci, 3)], "type")
    return labelled.select("transaction_hash", "log_index", "borrower", "date",
                           F.col("type").cast("int").alias("type"), "principal", "coll")


def edits(loans: DataFrame) -> DataFrame:
    """Each adjustment beside every earlier opening of the same borrower (null
    opening values when there is none). Liquidation is ignored."""
    order = F.struct(*[F.col(c) for c in ORDER])
    adj = loans.where(F.col("operation") == ADJUST).withColumn("_o", order)
    opens = loans.where(F.col("operation") == OPEN).select(
        "borrower", order.alias("_oo"), F.col("transaction_hash").alias("open_hash"),
        F.col("log_index").alias("open_log_index"), F.col("principal").alias("open_principal"),
        F.col("coll").alias("open_coll"))
    j = adj.join(opens, (adj["borrower"] == opens["borrower"]) & (opens["_oo"] < adj["_o"]), "left")
    return j.select("transaction_hash", "log_index", "open_hash", "open_log_index", adj["borrower"],
                    "date", "principal", "coll", "open_principal", "open_coll")


def _per_date_ops(per: DataFrame) -> DataFrame:
    """Counts and distinct borrowers of opens, closes and adjustments per date, from one row
    per (date, operation, borrower) with its logs in ``_n``."""
    agg = []
    for code, name in ((OPEN, "opens"), (CLOSE, "closes"), (ADJUST, "adjustments")):
        agg.append(F.coalesce(F.sum(F.when(F.col("operation") == code, F.col("_n"))), F.lit(0)).alias(name))
    for code, name in ((OPEN, "open"), (CLOSE, "close"), (ADJUST, "adjust")):
        agg.append(F.count_if((F.col("operation") == code) & F.col("borrower").isNotNull()).alias(f"{name}_borrowers"))
    return per.groupBy("date").agg(*agg)


def daily(loans: DataFrame) -> DataFrame:
    """Daily loan activity with gross (openings) and net (newest state per
    borrower, placed on its date) principal and collateral."""
    zero = F.lit(0).cast("decimal(38,18)")
    order = F.struct(*ORDER)
    # one row per date, operation and borrower serves all three parts, so the logs are read once
    per = stored(loans.groupBy("date", "operation", "borrower").agg(
        F.count("*").alias("_n"), F.sum("principal").alias("principal"), F.sum("coll").alias("coll"), F.max(order).alias("_order"),
        F.max_by(F.struct("principal", "coll"), order).alias("_state")))
    ops = _per_date_ops(per)
    gross = per.where(F.col("operation") == OPEN).groupBy("date").agg(
        F.sum("principal").alias("gross_principal"), F.sum("coll").alias("gross_coll"))
    newest = per.groupBy("borrower").agg(F.max_by(F.struct("date", "_state"), "_order").alias("_last"))
    net = newest.groupBy("_last.date").agg(
        F.sum("_last._state.principal").alias("net_principal"), F.sum("_last._state.coll").alias("net_coll"))
    d = ops.join(gross, "date", "left").join(net, "date", "left")
    for c in ("gross_principal", "gross_coll", "net_principal", "net_coll"):
        d = d.withColumn(c, F.coalesce(F.col(c), zero).cast("decimal(38,18)"))
    cols = ["date", "opens", "closes", "adjustments", "open_borrowers", "close_borrowers",
            "adjust_borrowers", "gross_principal", "gross_coll", "net_principal", "net_coll"]
    for c in ("gross_principal", "net_principal"):
        cols.append(finite_or_zero(win.rolling_mean(F.col(c).cast("double"), 30, "date")).alias(f"{c}_ma30"))
    for c in ("gross_principal", "net_principal"):
        cols.append(win.running_total(c, "date").cast("decimal(38,18)").alias(f"cumulative_{c}"))
    for c in ("gross_principal", "net_principal"):
        cols.append(finite_or_zero(change(c, win.lagged(c, 7, "date"))).alias(f"{c}_change7"))
    return d.select(*cols).withColumn("opens", F.col("opens").cast("long")).withColumn(
        "closes", F.col("closes").cast("long")).withColumn("adjustments", F.col("adjustments").cast("long"))


def _openings(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("operation") == OPEN)


def borrow_daily(loans: DataFrame) -> DataFrame:
    """Openings per date with running totals, one-row growth and 30-row means."""
    d = _openings(loans).groupBy("date").agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("borrower").alias("borrowers"),
        F.sum("principal").alias("principal"), F.sum("coll").alias("coll"))
    d = d.withColumn("cumulative_principal", win.running_total("principal", "date").cast("decimal(38,18)")) \
         .withColumn("cumulative_loans", win.running_total("loans", "date").cast("long"))
    return d.select(
        "date", "loans", "borrowers",
        F.col("principal").cast("decimal(38,18)").alias("principal"),
        F.col("coll").cast("decimal(38,18)").alias("coll"),
        "cumulative_principal", "cumulative_loans",
        change("cumulative_principal", win.lagged("cumulative_principal", 1, "date")).alias("principal_growth"),
        change("cumulative_loans", win.lagged("cumulative_loans", 1, "date")).alias("loans_growth"),
        win.rolling_mean(F.col("principal").cast("double"), 30, "date").alias("principal_ma30"),
        win.rolling_mean(F.col("loans").cast("double"), 30, "date").alias("loans_ma30"),
    )


def borrow_weekly(loans: DataFrame) -> DataFrame:
    """Sunday-Saturday weeks of openings labelled by the opening Sunday, gaps as 0."""
    d = _openings(loans).groupBy("date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("principal"), F.lit(0).cast("decimal(38,18)")).alias("principal"))
    r = resample_calendar(d, "date", "week_sun_start", ["loans", "principal"])
    return r.select(
        F.col("_bucket").alias("week_start"), F.col("loans").cast("long").alias("loans"),
        F.col("principal").cast("decimal(38,18)").alias("principal"),
        win.running_total("principal", "_bucket").cast("decimal(38,18)").alias("cumulative_principal"),
        change("principal", win.lagged("principal", 1, "_bucket")).alias("principal_change"),
    )


def borrow_summary(loans: DataFrame) -> DataFrame:
    """One row: mean and exact median loan, mean collateral, and daily means."""
    o = _openings(loans)
    a = o.agg(F.avg("principal").cast("double").alias("avg_principal"),
              F.avg("coll").cast("double").alias("avg_coll")).crossJoin(
        exact_percentiles(o, "principal", {"median_principal": 0.5})).select(
        "avg_principal", "median_principal", "avg_coll")
    per_day = o.groupBy("date").agg(F.sum("principal").alias("_p"), F.count(F.lit(1)).alias("_n"),
                                    F.count_distinct("borrower").alias("_b"))
    b = per_day.agg(F.avg("_p").cast("double").alias("avg_daily_principal"),
                    F.avg("_n").alias("avg_daily_loans"), F.avg("_b").alias("avg_daily_borrowers"))
    return a.crossJoin(b)


QUARTILE_BANDS = ["Low", "Med-Low", "Med-High", "High"]


def borrow_size_bins(loans: DataFrame) -> DataFrame:
    """Openings per principal quartile band (right-closed; Low includes the minimum)."""
    o = _openings(loans).where(F.col("principal").isNotNull()).withColumn("_p", F.col("principal").cast("double"))
    qs = {f"_q{i}": i / 4 for i in range(5)}
    edges = exact_percentiles(o, "_p", qs).select(F.array(*qs).alias("_q"))
    q = [F.col("_q")[i] for i in range(5)]
    banded = o.crossJoin(F.broadcast(edges)).withColumn(
        "band",
        F.when(F.col("_p") <= q[1], "Low").when(F.col("_p") <= q[2], "Med-Low")
        .when(F.col("_p") <= q[3], "Med-High").otherwise("High"))
    per = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("borrower").alias("borrowers"),
        F.sum("principal").alias("principal"), F.sum("coll").alias("coll"),
        F.avg("_p").alias("avg_principal"))
    spark = loans.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(QUARTILE_BANDS)], "band string, _i int")
    zero = F.lit(0).cast("decimal(38,18)")
    out = F.broadcast(bands).crossJoin(F.broadcast(edges)).join(per, "band", "left")
    lower = F.when(F.col("_i") == 0, F.lit(0.0)).otherwise(F.element_at("_q", F.col("_i") + 1))
    return out.orderBy("_i").select(
        "band", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("borrowers", F.lit(0)).cast("long").alias("borrowers"),
        F.coalesce("principal", zero).cast("decimal(38,18)").alias("principal"),
        F.coalesce("coll", zero).cast("decimal(38,18)").alias("coll"),
        "avg_principal", lower.alias("bin_min"),
        F.element_at("_q", F.col("_i") + 2).alias("bin_max"),
    )


# Fee parameters: the issuance rate and refinance share as 18-decimal base units,
# gas compensation as 18-decimal base units.
def loan_fees(loans: DataFrame, issuance_rate: float = 0.001, refinance_pct: float = 20.0,
              gas_compensation: float = 200.0) -> DataFrame:
    """Issuance fee of each opening (principal x rate) and refinance fee of each
    refinance ((principal + interest - gas compensation) x rate x refinance_pct / 100)."""
    p = F.col("principal").cast("double")
    i = F.col("interest").cast("double")
    fee = (F.when(F.col("operation") == OPEN, p * F.lit(issuance_rate))
           .when(F.col("operation") == REFINANCE,
                 (p + i - F.lit(gas_compensation)) * F.lit(issuance_rate) * F.lit(refinance_pct) / 100.0))
    kind = F.when(F.col("operation") == OPEN, "issuance").when(F.col("operation") == REFINANCE, "refinance")
    return loans.where(F.col("operation").isin(OPEN, REFINANCE)).select(
        "transaction_hash", "log_index", "date", "borrower", "operation", kind.alias("fee_kind"),
        "principal", "interest", fee.alias("fee"))


# ---------------------------------------------------------------- entry points (spark, source_dir)

def _inputs(spark: SparkSession, source_dir: str):
    t = Tables(spark, source_dir)
    price = collateral_price(token_dimension(t.token_registry, t.price_quotes))
    return t, price


def loans_from(spark, source_dir):
    t, price = _inputs(spark, source_dir)
    return stage_loans(t.trove_updates, price)


def staging_from(spark, source_dir):
    return loans_from(spark, source_dir).select(*STAGING_COLUMNS)


def liquidations_from(spark, source_dir):
    return stage_liquidations(Tables(spark, source_dir).trove_liquidations)


def open_positions_from(spark, source_dir):
    return open_positions(loans_from(spark, source_dir), liquidations_from(spark, source_dir))


def risk_distribution_from(spark, source_dir):
    return risk_distribution(open_positions_from(spark, source_dir))


def system_summary_from(spark, source_dir):
    t, price = _inputs(spark, source_dir)
    loans = stage_loans(t.trove_updates, price)
    liq = stage_liquidations(t.trove_liquidations)
    return system_summary(loans, liq, open_positions(loans, liq), price)


def adjustments_from(spark, source_dir):
    return adjustments(loans_from(spark, source_dir), liquidations_from(spark, source_dir))


def edits_from(spark, source_dir):
    return edits(loans_from(spark, source_dir))


def daily_from(spark, source_dir):
    return daily(loans_from(spark, source_dir))


def borrow_daily_from(spark, source_dir):
    return borrow_daily(loans_from(spark, source_dir))


def borrow_weekly_from(spark, source_dir):
    return borrow_weekly(loans_from(spark, source_dir))


def borrow_summary_from(spark, source_dir):
    return borrow_summary(loans_from(spark, source_dir))


def borrow_size_bins_from(spark, source_dir):
    return borrow_size_bins(loans_from(spark, source_dir))


def loan_fees_from(spark, source_dir):
    return loan_fees(loans_from(spark, source_dir))
