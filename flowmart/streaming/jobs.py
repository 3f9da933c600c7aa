"""Streaming jobs over landed Parquet files (one folder per raw table)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowmart import schemas
from flowmart.functions.time import epoch_to_date
from flowmart.jobs.layers import merge_dates
from flowmart.operators.filters import dedup_logs
from flowmart.plans import bridge, peg
from flowmart.sources.sinks import append_new_keys, new_location, table_exists
from flowmart.sources.tables import table_path

LOG_KEYS = ["transaction_hash", "log_index"]
EVENT_MONTH = "event_month"
RAW_COLUMNS = ["transaction_hash", "log_index", "timestamp_", "entity", "token", "amount", "sender", "recipient",
               "chain", "landed_at"]


def read_landed(spark: SparkSession, path: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder, oldest files first."""
    r = spark.readStream.schema(schema).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn(EVENT_MONTH, F.trunc(epoch_to_date("timestamp_"), "month"))


def _load_unseen(batch: DataFrame, raw_path: str) -> DataFrame:
    """Append the batch's unseen logs (each once) to the raw table."""
    return append_new_keys(_month(dedup_logs(batch)), raw_path, LOG_KEYS, partition_by=[EVENT_MONTH])


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest(spark: SparkSession, landing: str, raw_path: str, checkpoint: str | None = None,
           schema: StructType = schemas.BRIDGE_EVENTS, file_glob: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed logs into a raw table that holds each (transaction_hash,
    log_index) once, despite replayed files, late rows and restarts. Processes the
    available input, then stops. Returns the raw table."""
    ckpt = checkpoint or new_location(spark, "ingest-checkpoint")
    stream = read_landed(spark, landing, schema, file_glob, max_files_per_trigger)
    _run(stream, lambda batch, _epoch: _load_unseen(batch, raw_path), ckpt)
    if not table_exists(spark, raw_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(raw_path).drop(EVENT_MONTH)


def bridge_daily(spark: SparkSession, landing: str, tokens: DataFrame, root: str, checkpoint: str | None = None,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily bridge mart (USD per side, net flow, running TVL) correct as
    logs arrive, late ones included.

    The stream's state holds the key of every log seen and the sums of every date, so a batch
    reads its own rows only. It emits the whole sums of the dates it touches, which replace
    those at ``<root>/daily_sums``; a repeated batch gives the same table. The small daily mart
    at ``<root>/daily`` is then written anew with running totals."""
    ckpt = checkpoint or new_location(spark, "bridge-daily-checkpoint")
    sums_path, mart_path = f"{root}/daily_sums", f"{root}/daily"
    stream = read_landed(spark, landing, schemas.BRIDGE_EVENTS, file_glob, max_files_per_trigger)
    side = lambda kind: F.sum(F.when(F.col("type") == kind, F.col("usd")).otherwise(0.0))
    sums = bridge.stage(stream, tokens).groupBy("date").agg(
        side("deposit").alias("deposits_usd"), side("withdrawal").alias("withdrawals_usd"))

    def handle(batch: DataFrame, _epoch: int) -> None:
        touched = batch.withColumn("net_flow_usd", F.col("deposits_usd") - F.col("withdrawals_usd"))
        bridge.with_tvl(merge_dates(touched, sums_path)).write.mode("overwrite").parquet(mart_path)

    _run(sums, handle, ckpt, "update")
    if not table_exists(spark, mart_path):
        return spark.createDataFrame([], "date date, deposits_usd double, withdrawals_usd double, "
                                         "net_flow_usd double, tvl_usd double")
    return spark.read.parquet(mart_path)


def peg_alerts(spark: SparkSession, landing: str, dollar_pools: DataFrame, sink: str,
               checkpoint: str | None = None, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Price each reserve update of a dollar pool as it arrives (a stream-static
    join) and append its alert level to ``sink``, each update once. The sink is
    partitioned by month, and a batch is compared with the months it touches only."""
    ckpt = checkpoint or new_location(spark, "peg-alerts-checkpoint")
    stream = read_landed(spark, landing, schemas.RESERVE_SYNCS, file_glob, max_files_per_trigger)
    keyed = stream.select("transaction_hash", "log_index", "block_number", "timestamp_", "reserve0", "reserve1",
                          F.lower(F.regexp_replace("pool", r"^\s+|\s+$", "")).alias("_pool_addr"))
    priced = peg.alert_columns(peg.price_from_sync_rows(keyed.join(F.broadcast(dollar_pools), "_pool_addr")))

    def handle(batch: DataFrame, _epoch: int) -> None:
        monthly = batch.dropDuplicates(LOG_KEYS).withColumn(EVENT_MONTH, F.trunc("ts", "month"))
        append_new_keys(monthly, sink, LOG_KEYS, partition_by=[EVENT_MONTH])

    _run(priced, handle, ckpt)
    if not table_exists(spark, sink):
        return spark.createDataFrame([], priced.schema)
    return spark.read.parquet(sink).drop(EVENT_MONTH)


# ---------------------------------------------------------------- entry points (spark, source_dir)
# Each raw table path (a file or a folder of landed files) is streamed.

def ingest_from(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_location(spark, "stream-ingest")
    return ingest(spark, table_path(source_dir, "bridge_events"), f"{out}/raw",
                  f"{out}/_checkpoint").select(*RAW_COLUMNS)


def bridge_daily_from(spark: SparkSession, source_dir: str) -> DataFrame:
    from flowmart.plans.dims import token_dimension
    from flowmart.sources.tables import Tables

    t = Tables(spark, source_dir)
    out = new_location(spark, "stream-bridge-daily")
    return bridge_daily(spark, table_path(source_dir, "bridge_events"),
                        token_dimension(t.token_registry, t.price_quotes), out, f"{out}/_checkpoint")


def peg_alerts_from(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_location(spark, "stream-peg-alerts")
    return peg_alerts(spark, table_path(source_dir, "reserve_syncs"), peg.dollar_pools_from(spark, source_dir),
                      f"{out}/alerts", f"{out}/_checkpoint").select(
        "transaction_hash", "log_index", "pool", "ts", "price", "deviation", "level", "alert")
