"""Layout of the warehouse written by the refresh jobs: ``<warehouse>/<layer>/<table>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.time import epoch_to_date
from flowmart.sources.sinks import append_new_keys, new_location, table_exists
from flowmart.operators.filters import dedup_logs
from flowmart.session import checkpoint_dir

RAW, STAGING, MARTS = "raw", "staging", "marts"
LOG_KEYS = ["transaction_hash", "log_index"]
EVENT_MONTH = "event_month"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "warehouse"):
        self.spark = spark
        self.root = (root or new_location(spark, f"flowmart-{name}")).rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: str, table: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path(layer, table))


def land_raw(events: DataFrame, wh: Warehouse, table: str, grain: str = "month") -> DataFrame:
    """Append the batch's unseen logs to the raw table, one row per log. Returns the
    raw table (every log once).

    The raw table is partitioned by the event's month (or ``grain="day"``), and the
    key check joins on that partition column too, so an incremental batch only
    reads the keys of the months it touches."""
    day = epoch_to_date("timestamp_")
    part = F.trunc(day, "month") if grain == "month" else day
    batch = dedup_logs(events).withColumn(EVENT_MONTH, part)
    # rebalance: adaptive execution sizes the write tasks per partition and splits a hot one
    append_new_keys(batch.hint("rebalance", EVENT_MONTH), wh.path(RAW, table), LOG_KEYS,
                    partition_by=[EVENT_MONTH])
    return wh.read(RAW, table).drop(EVENT_MONTH)


def write_table(df: DataFrame, wh: Warehouse, layer: str, table: str) -> DataFrame:
    """Replace a derived table (staging or snapshot) with a full recomputation."""
    df.write.mode("overwrite").parquet(wh.path(layer, table))
    return wh.read(layer, table)


def merge_dates(df: DataFrame, path: str, date_col: str = "date") -> DataFrame:
    """Merge a daily table at ``path`` on its dates: the dates present in ``df`` are replaced
    and all others kept. The table is partitioned by month so that a daily series stays a
    handful of files; only the months of the batch are rewritten. Returns the table read back."""
    spark = df.sparkSession
    keyed = df.withColumn("month", F.trunc(date_col, "month"))
    if table_exists(spark, path):
        checkpoint_dir(spark)
        keyed = keyed.checkpoint()
        touched = spark.read.parquet(path).join(keyed.select("month").distinct(), "month", "left_semi")
        others = touched.join(keyed.select(date_col).distinct(), date_col, "left_anti")
        # stored first, as the write replaces the files that it reads
        keyed = keyed.unionByName(others).checkpoint()
    (keyed.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(path))
    return spark.read.parquet(path).select(*df.columns)


def merge_mart(df: DataFrame, wh: Warehouse, table: str, date_col: str = "date") -> DataFrame:
    """Merge a daily mart into the warehouse; see ``merge_dates``."""
    return merge_dates(df, wh.path(MARTS, table), date_col)
