"""Job on documents in which applications publish their transactions.

Documents are read as ``VARIANT`` values, so documents with other or missing fields need no
schema of their own: what a document lacks is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.amounts import trimmed
from flowmart.functions.time import epoch_to_date
from flowmart.jobs.layers import MARTS, STAGING, Warehouse, land_raw, write_table
from flowmart.operators.quantiles import exact_percentiles

#: Fields of a transaction, their types, and the names they are stored under.
FIELDS = {"transaction_hash": ("string", "transaction_hash"), "log_index": ("long", "log_index"), "timestamp": ("long", "timestamp_"),
          "amount": ("string", "amount"), "transaction_type": ("string", "transaction_type"), "from": ("string", "sender"), "to": ("string", "receiver")}
DAY_TYPE = ["dapp_name", "date", "transaction_type"]


def field(document: str | Column, name: str, kind: str) -> Column:
    """A field of a document, null if it is missing or of another type."""
    return F.try_variant_get(document, f"$.{name}", kind)


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Per application, date and type: transactions, their amounts in base units, and distinct
    senders and receivers. Unreadable amounts are null."""
    amount = trimmed("amount")
    typed = transactions.select(
        "dapp_name", epoch_to_date("timestamp_").alias("date"), F.lower(trimmed("transaction_type")).alias("transaction_type"),
        F.when(amount.rlike("^-?[0-9]+$"), amount).try_cast("decimal(38,0)").cast("double").alias("amount"),
        F.lower("sender").alias("sender"), F.lower("receiver").alias("receiver"))
    sums = typed.groupBy(*DAY_TYPE).agg(
        F.count("*").alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"), F.avg("amount").alias("avg_amount"),
        F.countDistinct("sender").alias("senders"), F.countDistinct("receiver").alias("receivers"))
    medians = exact_percentiles(typed, "amount", {"median_amount": 0.5}, group=DAY_TYPE)
    return sums.join(medians, DAY_TYPE, "left").select(*DAY_TYPE, "transactions", "total_amount", "avg_amount", "median_amount", "senders", "receivers")


def dapp_refresh(spark: SparkSession, documents: str, warehouse: str | None = None) -> DataFrame:
    """Split application documents, one a line below the path ``documents``, into transactions,
    each landed once, and a metadata row per document, and publish daily activity.

    Documents that can't be read or hold no transactions are set aside whole in
    ``staging/rejected_documents``."""
    wh = Warehouse(spark, warehouse, "dapps")
    listed = field("document", "transactions", "array<variant>")
    text = spark.read.text(documents).where(F.trim("value") != "").withColumn("document", F.try_parse_json("value"))
    read = text.select("value", field("document", "dapp_name", "string").alias("dapp_name"), listed.alias("transactions"))
    usable = F.coalesce(F.size("transactions"), F.lit(0)) > 0
    write_table(read.where(~usable).select("value"), wh, STAGING, "rejected_documents")
    good = read.where(usable)
    write_table(good.select(F.sha2("value", 256).alias("document_id"), "dapp_name", F.size("transactions").alias("transactions")),
                wh, STAGING, "documents")
    each = good.select("dapp_name", F.explode("transactions").alias("transaction")).select(
        "dapp_name", *[field("transaction", name, kind).alias(stored) for name, (kind, stored) in FIELDS.items()])
    return write_table(daily_activity(land_raw(each, wh, "dapp_transactions")), wh, MARTS, "dapp_activity")
