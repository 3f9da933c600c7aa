"""Staking marts: staged stake locks and stake summaries for today, seven days,
all time and weekly epochs.

Epochs are weeks counted from a Thursday anchor. All-time counts start at the
staking launch date; all-time sums include every start date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import scale_amount
from flowmart.functions.text import normalize_address
from flowmart.functions.time import duration_text, epoch_index, seconds_to_date
from flowmart.operators.joins import lookup_join
from flowmart.plans.dims import DEFAULT_DECIMALS, token_dimension
from flowmart.sources.tables import Tables

# First epoch start (a Thursday) and the staking launch date.
EPOCH_ANCHOR = "2025-12-11"
LAUNCH_DATE = "2025-12-18"
SECONDS_PER_DAY = 86_400

STAGING_COLUMNS = [
    "stake_id", "staker", "start_date", "unlock_date", "withdrawn_date", "lock_seconds", "selected_seconds",
    "lock_days", "symbol", "amount", "total_earned", "withdrawn_amount", "is_permanent", "is_withdrawn",
]


def stage(stakes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Stake locks with a start: staker, dates, lock durations (null as 0) in seconds,
    whole days and text, token symbol, and amounts scaled by the token's decimals."""
    s = stakes.where(F.col("initialized_at").isNotNull()).select(
        "stake_id", normalize_address(F.col("staker.id")).alias("staker"),
        seconds_to_date("initialized_at").alias("start_date"),
        F.when((F.col("unlock_at") != 0) & ~F.coalesce("is_permanent", F.lit(False)),
               seconds_to_date("unlock_at")).alias("unlock_date"),
        seconds_to_date("withdrawn_at").alias("withdrawn_date"),
        F.coalesce("lock_duration", F.lit(0)).cast("long").alias("lock_seconds"),
        F.coalesce("selected_lock_duration", F.lit(0)).cast("long").alias("selected_seconds"),
        normalize_address("token").alias("address"),
        "amount", "total_earned", "withdrawn_amount", "is_permanent", "is_withdrawn")
    j = lookup_join(s, tokens.select("address", "symbol", "decimals"), "address")
    dec = F.coalesce(F.col("decimals"), F.lit(DEFAULT_DECIMALS))
    return j.select(
        "stake_id", "staker", "start_date", "unlock_date", "withdrawn_date", "lock_seconds", "selected_seconds",
        F.floor(F.col("lock_seconds") / SECONDS_PER_DAY).cast("long").alias("lock_days"),
        duration_text("lock_seconds").alias("lock_text"),
        F.coalesce("symbol", "address").alias("symbol"),
        scale_amount("amount", dec).alias("amount"),
        scale_amount("total_earned", dec).alias("total_earned"),
        scale_amount("withdrawn_amount", dec).alias("withdrawn_amount"),
        "is_permanent", "is_withdrawn")


def _as_of(staged: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return staged.agg(F.max("start_date").alias("_as_of"))
    return staged.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))




def period_summary(staged: DataFrame, as_of=None, launch: str = LAUNCH_DATE) -> DataFrame:
    """Per period (today, 7d, all_time) and token: stakes, stakers, permanent locks,
    staked and earned. Stakes after ``as_of`` (default: the latest start) are excluded."""
    s = staged.crossJoin(F.broadcast(_as_of(staged, as_of))).where(F.col("start_date") <= F.col("_as_of"))
    d, a = F.col("start_date"), F.col("_as_of")
    launched = d >= F.lit(launch).cast("date")
    frames = [("today", d == a, d == a), ("7d", d >= F.date_sub(a, 7), d >= F.date_sub(a, 7)),
              ("all_time", launched, F.lit(True))]
    tagged = s.select("symbol", "staker", "is_permanent", "amount", "total_earned", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), count_cond.alias("_c"), sum_cond.alias("_s"))
        for p, count_cond, sum_cond in frames])))
    zero = F.lit(0).cast("decimal(38,18)")
    out = tagged.groupBy("period", F.col("symbol").alias("token")).agg(
        F.count_if(F.col("_c")).alias("stakes"),
        F.count_distinct(F.when(F.col("_c"), F.col("staker"))).alias("stakers"),
        F.count_if(F.col("_c") & F.coalesce("is_permanent", F.lit(False))).alias("permanent"),
        F.coalesce(F.sum(F.when(F.col("_s"), F.col("amount"))), zero).cast("decimal(38,18)").alias("staked"),
        F.coalesce(F.sum(F.when(F.col("_s"), F.col("total_earned"))), zero).cast("decimal(38,18)").alias("earned"))
    return out


def epoch_summary(staged: DataFrame, as_of=None, anchor: str = EPOCH_ANCHOR) -> DataFrame:
    """Per weekly epoch and token: stakes, stakers, permanent locks, staked and
    earned, flagging the epoch holding ``as_of`` and the one before it."""
    s = staged.crossJoin(F.broadcast(_as_of(staged, as_of))).where(F.col("start_date") <= F.col("_as_of"))
    s = s.withColumn("epoch", epoch_index("start_date", anchor)).withColumn(
        "_cur", epoch_index("_as_of", anchor))
    zero = F.lit(0).cast("decimal(38,18)")
    per = s.groupBy("epoch", "symbol", "_cur").agg(
        F.count(F.lit(1)).alias("stakes"), F.count_distinct("staker").alias("stakers"),
        F.count_if(F.coalesce("is_permanent", F.lit(False))).alias("permanent"),
        F.coalesce(F.sum("amount"), zero).cast("decimal(38,18)").alias("staked"),
        F.coalesce(F.sum("total_earned"), zero).cast("decimal(38,18)").alias("earned"))
    start = F.date_add(F.lit(anchor).cast("date"), (F.col("epoch") * 7).cast("int"))
    return per.select(
        "epoch", "symbol", start.alias("epoch_start"), F.date_add(start, 6).alias("epoch_end"),
        "stakes", "stakers", "permanent", "staked", "earned",
        (F.col("epoch") == F.col("_cur")).alias("is_current"),
        (F.col("epoch") == F.col("_cur") - 1).alias("is_last_complete"))


# ---------------------------------------------------------------- entry points (spark, source_dir)

def staged_from(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return stage(t.stakes, token_dimension(t.token_registry, t.price_quotes))


def staging_from(spark, source_dir):
    return staged_from(spark, source_dir).select(*STAGING_COLUMNS)


def period_summary_from(spark, source_dir):
    return period_summary(staged_from(spark, source_dir))


def epoch_summary_from(spark, source_dir):
    return epoch_summary(staged_from(spark, source_dir))
