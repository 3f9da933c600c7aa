"""Application transaction marts.

An application publishes documents that carry its metadata beside a list of its
transactions (hash, ISO-8601 timestamp, amount, optional fee, transaction type,
sender ``from`` and receiver ``to``). These jobs read the documents, type the
transactions, and build a daily table per transaction type and a one-row
summary. Amounts and fees are parsed leniently: unreadable amounts are null and
a missing or unreadable fee is 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowmart.functions.amounts import coerce_numeric, trimmed
from flowmart.functions.time import weekday_name
from flowmart.operators.filters import stack_roles
from flowmart.operators.quantiles import exact_percentiles
from flowmart.session import checkpoint_dir
from flowmart.sources.landed import read_envelope

META = StructType([StructField(n, StringType(), True) for n in ("document_id", "dapp_name", "contract_address")])
TRANSACTION = StructType([StructField(n, StringType(), True) for n in (
    "transaction_hash", "timestamp", "amount", "fee", "transaction_type", "from", "to")])

PIVOTED = {  # metric -> value for a type absent on a day
    "transaction_count": 0, "total_amount": 0.0, "avg_amount": None, "median_amount": None,
    "total_fees": 0.0, "avg_fees": None, "unique_senders": 0, "unique_receivers": 0,
}


def read_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Transaction rows (with the document id) and one metadata row per document."""
    return read_envelope(spark, path, META, TRANSACTION, copy_meta=("document_id",))


def staging(txs: DataFrame) -> DataFrame:
    """Typed transactions: timestamp, UTC date and weekday, amount (null when
    unreadable), fee (0 when missing), lower-cased trimmed type."""
    fee = F.col("fee") if "fee" in txs.columns else F.lit(None)
    ts = F.try_to_timestamp(trimmed("timestamp"))
    return txs.select(
        "transaction_hash", ts.alias("ts"), F.to_date(ts).alias("date"),
        weekday_name(F.to_date(ts)).alias("day_of_week"),
        F.lower(trimmed("transaction_type")).alias("transaction_type"),
        coerce_numeric("amount").alias("amount"), coerce_numeric(fee, 0).alias("fee"),
        F.col("from"), F.col("to"))


def daily_by_type(staged: DataFrame) -> DataFrame:
    """One row per (date, type): transactions (non-null hashes), amount sum, mean
    and exact median, fee sum and mean, distinct senders and receivers. Rows
    without a date or a type are left out."""
    keys = ["date", "transaction_type"]
    s = staged.where(F.col("date").isNotNull() & F.col("transaction_type").isNotNull())
    per = s.groupBy(*keys).agg(
        F.count("transaction_hash").alias("transaction_count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.sum("fee").alias("total_fees"), F.avg("fee").alias("avg_fees"),
        F.count_distinct("from").alias("unique_senders"), F.count_distinct("to").alias("unique_receivers"))
    med = exact_percentiles(s, "amount", {"median_amount": 0.5}, group=keys)
    return per.join(med, keys, "left").select(*keys, *PIVOTED)


def daily(staged: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Per date, each metric of ``daily_by_type`` as ``<metric>_<type>`` columns,
    with transaction, amount and fee totals over all types (``*_all``).

    Counts and sums of a type absent on a day are 0, its means and median null.
    ``types`` fixes the type columns; by default they are the types present. Where there
    are too many for columns, ``daily_by_type`` holds the same figures as rows.
    """
    long = daily_by_type(staged)
    if types is None:
        # one row per (date, type): stored once in the shared checkpoint folder so the
        # type list and the pivot read the same rows instead of aggregating twice
        checkpoint_dir(long.sparkSession)
        long = long.checkpoint()
        types = sorted(r[0] for r in long.select("transaction_type").distinct().collect())
    cols = []
    for t in types:
        hit = F.col("transaction_type") == F.lit(t)
        for metric, absent in PIVOTED.items():
            v = F.max(F.when(hit, F.col(metric)))
            cols.append((v if absent is None else F.coalesce(v, F.lit(absent))).alias(f"{metric}_{t}"))
    wide = long.groupBy("date").agg(*cols)

    def total(metric: str) -> Column:
        return sum((F.col(f"{metric}_{t}") for t in types), F.lit(0))

    return wide.select(
        "date", *[f"{m}_{t}" for t in types for m in PIVOTED],
        total("total_amount").cast("double").alias("total_volume_all"),
        total("transaction_count").cast("long").alias("total_transactions_all"),
        total("total_fees").cast("double").alias("total_fees_all"))


def summary(staged: DataFrame) -> DataFrame:
    """One row: transactions, volume, fees, distinct addresses on either side,
    mean transaction size and the first and last timestamp."""
    totals = staged.agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_volume"),
        F.sum("fee").alias("total_fees"), F.avg("amount").alias("avg_transaction_size"),
        F.min("ts").alias("first_timestamp"), F.max("ts").alias("last_timestamp"))
    addresses = stack_roles(staged, {"from": "from", "to": "to"}, [], out="address").agg(
        F.count_distinct("address").alias("unique_addresses"))
    return totals.crossJoin(addresses).select(
        "transactions", "total_volume", "total_fees", "unique_addresses", "avg_transaction_size",
        "first_timestamp", "last_timestamp")
