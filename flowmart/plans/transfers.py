"""Token-transfer marts: pegged-token supply (mints and burns), vault flows and
TVL from vault-share transfers, recent transfer volume, partner transfers and a
per-token supply snapshot.

A transfer from the zero address is a mint (a vault deposit); one to the zero
address is a burn (a vault withdrawal, which wins when both hold).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import scale_amount
from flowmart.functions.text import normalize_address
from flowmart.functions.time import epoch_to_date, epoch_to_timestamp
from flowmart.operators import windows as win
from flowmart.operators.filters import ZERO_ADDRESS, classify_transfer, dedup_logs
from flowmart.operators.joins import lookup_join
from flowmart.plans.dims import DEFAULT_DECIMALS, token_dimension
from flowmart.sources.tables import Tables

ZERO_DEC = "CAST(0 AS DECIMAL(38,18))"
RECENT_TRANSFERS = 100
PEGGED = "pegged AND token_type = 'stablecoin'"
VAULT_SHARES = "token_type = 'vault_share'"


def _zero():
    return F.lit(0).cast("decimal(38,18)")


def stage(transfers: DataFrame, tokens: DataFrame, only: str = "true", deduplicated: bool = False) -> DataFrame:
    """Distinct transfers with lower-cased parties, token attributes and scaled value.

    ``only`` is a condition on the token attributes. It applies before copies are removed,
    so transfers of other tokens are never shuffled. Pass ``deduplicated`` for a keyed raw
    table, which holds each transfer once."""
    t = transfers.select(
        "transaction_hash", "log_index", "block_number", "value",
        epoch_to_timestamp("timestamp_").alias("ts"), epoch_to_date("timestamp_").alias("date"),
        normalize_address("token").alias("address"),
        normalize_address("from_address").alias("from_address"),
        normalize_address("to_address").alias("to_address"))
    dim = tokens.select("address", "symbol", "token_type", "decimals", "pegged")
    j = lookup_join(t, dim, "address").where(only)
    j = dedup_logs(j, deduplicated=deduplicated)
    amount = scale_amount("value", F.coalesce(F.col("decimals"), F.lit(DEFAULT_DECIMALS)))
    return j.withColumn("amount", amount).withColumn("symbol", F.coalesce("symbol", "address")).drop("value")


def pegged_transfers(staged: DataFrame) -> DataFrame:
    return staged.where(PEGGED)


def vault_transfers(staged: DataFrame) -> DataFrame:
    return staged.where(VAULT_SHARES).withColumn(
        "kind", classify_transfer("from_address", "to_address"))


def supply_daily(staged: DataFrame) -> DataFrame:
    """Daily mints and burns of the pegged token with counts, amounts, minters,
    burners, 7-row means and running supply. Distinct wallets are reduced to one
    row per (date, side, wallet) before counting."""
    p = pegged_transfers(staged)
    mint = F.col("from_address") == ZERO_ADDRESS
    burn = F.col("to_address") == ZERO_ADDRESS
    sides = p.where(mint | burn).select("date", "amount", "from_address", "to_address", F.inline(F.array(
        F.struct(F.lit("mint").alias("side"), F.col("to_address").alias("wallet"), mint.alias("_on")),
        F.struct(F.lit("burn").alias("side"), F.col("from_address").alias("wallet"), burn.alias("_on")),
    ))).where("_on")
    per_wallet = sides.groupBy("date", "side", "wallet").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("amount", _zero())).alias("_amt"))
    is_mint, is_burn = F.col("side") == "mint", F.col("side") == "burn"
    d = per_wallet.groupBy("date").agg(
        F.coalesce(F.sum(F.when(is_mint, F.col("_n"))), F.lit(0)).cast("long").alias("mint_count"),
        F.coalesce(F.sum(F.when(is_mint, F.col("_amt"))), _zero()).cast("decimal(38,18)").alias("mint_amount"),
        F.coalesce(F.sum(F.when(is_burn, F.col("_n"))), F.lit(0)).cast("long").alias("burn_count"),
        F.coalesce(F.sum(F.when(is_burn, F.col("_amt"))), _zero()).cast("decimal(38,18)").alias("burn_amount"),
        F.count_if(is_mint & F.col("wallet").isNotNull()).alias("minters"),
        F.count_if(is_burn & F.col("wallet").isNotNull()).alias("burners"),
        # a sum of signed amounts keeps the 18th decimal, a difference of sums does not
        F.sum(F.when(is_mint, F.col("_amt")).otherwise(-F.col("_amt"))).alias("_net"))
    cm = win.running_total("mint_amount", "date").cast("decimal(38,18)")
    cb = win.running_total("burn_amount", "date").cast("decimal(38,18)")
    return d.select(
        "date", "mint_count", "mint_amount", "burn_count", "burn_amount", "minters", "burners",
        win.rolling_mean(F.col("mint_amount").cast("double"), 7, "date").alias("mint_amount_ma7"),
        win.rolling_mean(F.col("burn_amount").cast("double"), 7, "date").alias("burn_amount_ma7"),
        cm.alias("cumulative_minted"), cb.alias("cumulative_burned"),
        win.running_total("_net", "date").cast("decimal(38,18)").alias("net_supply"))


def vault_summary(staged: DataFrame) -> DataFrame:
    v = vault_transfers(staged)
    dep, wd = F.col("kind") == "deposit", F.col("kind") == "withdrawal"
    amt = F.coalesce("amount", _zero())
    a = v.agg(
        F.coalesce(F.sum(F.when(dep, amt)), _zero()).cast("decimal(38,18)").alias("deposit_amount"),
        F.count_if(dep).alias("deposit_count"),
        F.count_distinct(F.when(dep, F.col("to_address"))).alias("depositors"),
        F.coalesce(F.sum(F.when(wd, amt)), _zero()).cast("decimal(38,18)").alias("withdrawal_amount"),
        F.count_if(wd).alias("withdrawal_count"),
        F.count_distinct(F.when(wd, F.col("from_address"))).alias("withdrawers"),
        F.coalesce(F.sum(F.when(dep, amt).when(wd, -amt)), _zero()).alias("tvl"))
    return a


def vault_daily(staged: DataFrame) -> DataFrame:
    """Per date with vault-share transfers: volume (all kinds), counts and amounts
    per side, net flow, running TVL and distinct receivers (zero address included)."""
    v = vault_transfers(staged)
    dep, wd = F.col("kind") == "deposit", F.col("kind") == "withdrawal"
    amt = F.coalesce("amount", _zero())
    d = v.groupBy("date").agg(
        F.sum(amt).cast("decimal(38,18)").alias("volume"),
        F.count_if(dep).alias("deposit_count"),
        F.coalesce(F.sum(F.when(dep, amt)), _zero()).cast("decimal(38,18)").alias("deposit_amount"),
        F.count_if(wd).alias("withdrawal_count"),
        F.coalesce(F.sum(F.when(wd, amt)), _zero()).cast("decimal(38,18)").alias("withdrawal_amount"),
        F.count_distinct("to_address").alias("receivers"),
        F.coalesce(F.sum(F.when(dep, amt).when(wd, -amt)), _zero()).alias("net_flow"))
    return d.select("date", "volume", "deposit_count", "deposit_amount", "withdrawal_count", "withdrawal_amount",
                    "net_flow", win.running_total("net_flow", "date").cast("decimal(38,18)").alias("tvl"),
                    "receivers")


def recent_volume(staged: DataFrame, n: int = RECENT_TRANSFERS) -> DataFrame:
    """Count and scaled volume of the latest ``n`` pegged-token transfers (a top-n
    report: Spark keeps the top rows of each partition before merging)."""
    p = pegged_transfers(staged)
    latest = p.orderBy(F.col("ts").desc(), F.col("block_number").desc(), F.col("log_index").desc(),
                       F.col("transaction_hash").desc()).limit(n)
    return latest.agg(F.count(F.lit(1)).alias("transfers"),
                      F.coalesce(F.sum(F.coalesce("amount", _zero())), _zero()).cast("decimal(38,18)").alias("volume"))


def busiest_sender(transfers: DataFrame) -> str | None:
    """The address, apart from the zero address, that sends the most transfers, copies included."""
    sent = transfers.groupBy(normalize_address("from_address").alias("sender")).agg(F.count("*").alias("n"))
    return sent.where(F.col("sender") != ZERO_ADDRESS).agg(F.max_by("sender", F.struct("n", "sender"))).first()[0]


def partner_transfers(transfers: DataFrame, tokens: DataFrame, partner: str | None = None) -> DataFrame:
    """Transfers sent by one partner address: date, recipient, symbol, scaled amount.
    ``partner`` defaults to the busiest sender. Only the partner's transfers are shuffled to
    remove copies."""
    sender = partner or busiest_sender(transfers) or ""
    sent = transfers.where(normalize_address("from_address") == sender.strip().lower())
    return stage(sent, tokens).select("transaction_hash", "log_index", "date", F.col("to_address").alias("recipient"), "symbol",
                    "amount")


def supply_snapshot(staged: DataFrame) -> DataFrame:
    """Per token: facts (symbol, type, decimals) beside counters: transfers, minted,
    burned and net supply (scaled), holders with a positive balance, distinct
    senders and receivers, and the time of the last transfer. Balances are
    aggregated per (token, wallet) map-side, so hot wallets do not skew."""
    legs = staged.select("address", "symbol", "token_type", "decimals", F.inline(F.array(
        F.struct(F.col("to_address").alias("wallet"), F.coalesce("amount", _zero()).alias("delta")),
        F.struct(F.col("from_address").alias("wallet"), (-F.coalesce("amount", _zero())).alias("delta")),
    ))).where(F.col("wallet") != ZERO_ADDRESS)
    balances = legs.groupBy("address", "wallet").agg(F.sum("delta").alias("_bal"))
    holders = balances.groupBy("address").agg(F.count_if(F.col("_bal") > 0).alias("holders"))
    mint = F.col("from_address") == ZERO_ADDRESS
    burn = F.col("to_address") == ZERO_ADDRESS
    amt = F.coalesce("amount", _zero())
    facts = staged.groupBy("address").agg(
        F.max("symbol").alias("symbol"), F.max("token_type").alias("token_type"),
        F.max("decimals").alias("decimals"), F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum(F.when(mint, amt)), _zero()).cast("decimal(38,18)").alias("minted"),
        F.coalesce(F.sum(F.when(burn, amt)), _zero()).cast("decimal(38,18)").alias("burned"),
        F.count_distinct("from_address").alias("senders"), F.count_distinct("to_address").alias("receivers"),
        F.coalesce(F.sum(F.when(mint & ~burn, amt).when(burn & ~mint, -amt)), _zero()).alias("supply"),
        F.max("ts").alias("as_of"))
    return facts.join(holders, "address", "left").select(
        F.col("address").alias("token"), "symbol", "token_type", "decimals", "transfers", "minted", "burned",
        "supply",
        F.coalesce("holders", F.lit(0)).cast("long").alias("holders"), "senders", "receivers", "as_of")


# ---------------------------------------------------------------- entry points (spark, source_dir)

def staged_from(spark: SparkSession, source_dir: str, only: str = "true") -> DataFrame:
    t = Tables(spark, source_dir)
    return stage(t.token_transfers, token_dimension(t.token_registry, t.price_quotes), only)


def supply_daily_from(spark, source_dir):
    return supply_daily(staged_from(spark, source_dir, PEGGED))


def vault_summary_from(spark, source_dir):
    return vault_summary(staged_from(spark, source_dir, VAULT_SHARES))


def vault_daily_from(spark, source_dir):
    return vault_daily(staged_from(spark, source_dir, VAULT_SHARES))


def recent_volume_from(spark, source_dir):
    return recent_volume(staged_from(spark, source_dir, PEGGED))


def partner_transfers_from(spark, source_dir):
    t = Tables(spark, source_dir)
    return partner_transfers(t.token_transfers, token_dimension(t.token_registry, t.price_quotes))


def supply_snapshot_from(spark, source_dir):
    return supply_snapshot(staged_from(spark, source_dir))
