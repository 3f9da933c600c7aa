"""Token balances per wallet, and how many wallets held a token each day and how much.

A balance counts from the day of a transfer to the day before the wallet's next one. Numbers
of holders and amounts held follow from what changes on each day. The ten largest balances
of a day are found by cutting the days of each balance into aligned blocks of 1, 2, 4, ...
days: ten balances of each block are enough, as those of a day lie in the few blocks that
hold it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.amounts import AMOUNT_TYPE, signed_amount
from flowmart.functions.ratios import safe_ratio
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date
from flowmart.operators import windows as win
from flowmart.operators.filters import ZERO_ADDRESS, dedup_logs
from flowmart.operators.joins import lookup_join
from flowmart.plans.dims import DEFAULT_DECIMALS

LARGEST = 10
#: Blocks of up to 2**12 days.
LEVELS = 13


def balance_spans(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per token, wallet and day with a transfer: the ``balance`` at its end, and the day
    ``until`` which it stays, null for the current one. The zero address is no wallet."""
    named = dedup_logs(transfers).select(
        normalize_address("token").alias("address"), normalize_address("from_address").alias("sender"),
        normalize_address("to_address").alias("receiver"), "value", epoch_to_date("timestamp_").alias("date"))
    amount = signed_amount("value", F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)))
    sides = F.inline(F.array(F.struct(F.col("receiver").alias("wallet"), F.col("amount").alias("change")),
                             F.struct(F.col("sender").alias("wallet"), (-F.col("amount")).alias("change"))))
    moved = lookup_join(named, tokens.select("address", "decimals"), "address").withColumn("amount", amount)
    changes = (moved.select(F.col("address").alias("token"), "date", sides).where(F.col("wallet") != ZERO_ADDRESS)
               .groupBy("token", "wallet", "date").agg(F.sum("change").cast(AMOUNT_TYPE).alias("change")))
    own = Window.partitionBy("token", "wallet").orderBy("date")
    return changes.select("token", "wallet", "date", F.lead("date").over(own).alias("until"), F.sum("change").over(own).cast(AMOUNT_TYPE).alias("balance"))


def current_balances(spans: DataFrame) -> DataFrame:
    return spans.where("until is null").select("token", "wallet", "balance", F.col("date").alias("last_date"))


def token_days(transfers: DataFrame) -> DataFrame:
    """Each token's dates from its first transfer to the last of any token."""
    first = transfers.groupBy(normalize_address("token").alias("token")).agg(
        F.min(epoch_to_date("timestamp_")).alias("first"), F.max(epoch_to_date("timestamp_")).alias("last"))
    last = first.agg(F.max("last").alias("end"))
    return first.crossJoin(F.broadcast(last)).select("token", F.explode(F.sequence("first", "end")).alias("date"))


def largest_balances(held: DataFrame, days: DataFrame) -> DataFrame:
    """Per token and date: the sum of its ``LARGEST`` largest balances."""
    start, end = F.unix_date("date"), F.unix_date(F.coalesce(F.col("until"), F.date_add("end", 1)))
    def blocks(level):
        low, high = F.ceil(start / F.pow(F.lit(2), level)), F.floor(end / F.pow(F.lit(2), level))
        block = lambda number: F.struct(level.alias("level"), number.cast("long").alias("block"))
        return F.array_compact(F.array(F.when((low < high) & (low % 2 == 1), block(low)), F.when((low < high) & (high % 2 == 1), block(high - 1))))

    cut = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), blocks))
    ends = days.agg(F.max("date").alias("end"))
    placed = held.crossJoin(F.broadcast(ends)).select("token", "wallet", "balance", F.inline(cut))
    top = lambda df, *keys: df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("balance"), "wallet"))).where(F.col("rank") <= LARGEST).drop("rank")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    block = F.floor(F.unix_date("date") / F.pow(F.lit(2), F.col("level"))).cast("long")
    of_day = days.select("token", "date", levels.alias("level")).withColumn("block", block).join(top(placed, "token", "level", "block"), ["token", "level", "block"])
    return top(of_day, "token", "date").groupBy("token", "date").agg(F.sum("balance").alias("largest"))


def daily_holders(spans: DataFrame, days: DataFrame) -> DataFrame:
    """Per token and date of ``days``: wallets with a balance above 0, what they hold, and the
    percentage of it in the ten largest balances."""
    held = spans.where("balance > 0")
    changes = held.select("token", F.inline(F.array(
        F.struct("date", F.lit(1).alias("holders"), F.col("balance").alias("held")),
        F.struct(F.col("until").alias("date"), F.lit(-1).alias("holders"), (-F.col("balance")).alias("held"))))).where("date is not null")
    daily = changes.groupBy("token", "date").agg(F.sum("holders").alias("holders"), F.sum("held").alias("held"))
    joined = days.join(daily, ["token", "date"], "left").select(
        "token", "date", F.coalesce(win.running_total("holders", "date", "token"), F.lit(0)).cast("long").alias("holders"),
        F.coalesce(win.running_total("held", "date", "token"), F.lit(0)).cast(AMOUNT_TYPE).alias("held"))
    return joined.join(largest_balances(held, days), ["token", "date"], "left").select(
        "token", "date", "holders", "held", F.when(F.col("holders") > 0, safe_ratio("largest", "held") * 100.0).alias("top10_share"))
