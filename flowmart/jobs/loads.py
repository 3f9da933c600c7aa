"""Runnable loads and exports over the raw tables: incremental raw load, keyed
merge, id assignment, dated and JSON exports, text replay, validation, schema
conforming and layer-table creation. Each writes under a fresh folder of the
session's checkpoint folder and returns what it wrote, read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowmart import schemas
from flowmart.functions.time import epoch_micros
from flowmart.operators.filters import latest_per_key
from flowmart.plans import bridge, pools
from flowmart.plans.dims import token_dimension
from flowmart.session import stored
from flowmart.sources import sinks
from flowmart.sources.tables import Tables

RAW_BRIDGE_COLUMNS = ["transaction_hash", "log_index", "block_number", "timestamp_", "entity", "token", "amount",
                      "sender", "recipient", "chain", "landed_at"]
MERGE_COLUMNS = ["borrower_key", *schemas.TROVE_UPDATES.names]


def raw_append_new_keys_from(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load bridge logs into a raw table, appending only keys it lacks."""
    target = target or f"{sinks.new_location(spark, 'raw-append')}/bridge_events"
    batch = Tables(spark, source_dir).bridge_events
    sinks.append_new_keys(batch, target, ["transaction_hash", "log_index"])
    return spark.read.parquet(target).select(*RAW_BRIDGE_COLUMNS)


def latest_trove_states(updates: DataFrame) -> DataFrame:
    """Newest raw trove update per lower-cased borrower, by time, block, log index and hash."""
    keyed = updates.withColumns({"borrower_key": F.lower("borrower"), "_t": epoch_micros("timestamp_")})
    return latest_per_key(keyed, ["borrower_key"], ["_t", "block_number", "log_index", "transaction_hash"]).select(*MERGE_COLUMNS)


def staging_merge_by_key_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each borrower's newest state into a keyed table.

    The target starts as the states known from the logs that landed in the first
    half of the landing period; the batch is every borrower's newest state."""
    updates = Tables(spark, source_dir).trove_updates
    landed = F.unix_micros("landed_at")
    mid = updates.agg(((F.min(landed) + F.max(landed)) / 2).alias("_mid"))
    early = updates.crossJoin(F.broadcast(mid)).where(landed <= F.col("_mid"))
    root = sinks.new_location(spark, "merge-by-key")
    latest_trove_states(early).write.parquet(f"{root}/v0")
    return sinks.merge_into_new_location(latest_trove_states(updates), f"{root}/v0", ["borrower_key"],
                                         f"{root}/v1")


def append_with_ids_from(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append stake rows in stake_id order with consecutive ids after the target's maximum;
    returns the appended rows."""
    target = target or f"{sinks.new_location(spark, 'append-ids')}/stakes"
    stakes = Tables(spark, source_dir).stakes.select("stake_id")
    return sinks.append_with_ids(stakes, target, ["stake_id"]).select("id", "stake_id")


def dated_export_from(spark: SparkSession, source_dir: str, as_of: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Export the daily bridge mart under partition ``as_of`` (default: the latest data date)."""
    daily = bridge.daily_flows(bridge.staged_from(spark, source_dir))
    if as_of is None:
        as_of = str(daily.agg(F.max("date")).first()[0])
    root = root or sinks.new_location(spark, "dated-export")
    return sinks.dated_export(daily, root, as_of)


def metrics_snapshot_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the pool summary and efficiency tables with scalars as JSON documents."""
    liquidity, stats, dims = pools._all(spark, source_dir)
    eff = stored(pools.efficiency(liquidity, stats, dims))
    tables = {"pool_summary": pools.summary(liquidity, stats, dims, eff=eff), "pool_efficiency": eff}
    return sinks.metrics_snapshot(tables, {"source_dir": source_dir},
                                  sinks.new_location(spark, "metrics-snapshot"), "pools_refresh")


TEXT_BRIDGE_SCHEMA = StructType([
    StructField(f.name, LongType() if f.name in ("log_index", "block_number", "timestamp_") else StringType(), True)
    for f in schemas.BRIDGE_EVENTS.fields])


def csv_replay_from(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write raw bridge logs to delimited text and replay the daily mart from it.

    White space and odd text in amounts survive the round trip: the writer and
    reader keep leading and trailing spaces, and every amount or code stays text."""
    t = Tables(spark, source_dir)
    root = root or sinks.new_location(spark, "csv-replay")
    opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "escape": '"'}
    t.bridge_events.write.options(**opts).csv(root)
    text = spark.read.options(**opts).schema(TEXT_BRIDGE_SCHEMA).csv(root)
    typed = text.withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    return bridge.daily_flows(bridge.stage(typed, token_dimension(t.token_registry, t.price_quotes)))


def validate_table_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return sinks.validate_table(Tables(spark, source_dir).bridge_events)


def conform_table_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw bridge logs (lower-case names, temporal casts) into a new table."""
    return sinks.conform_and_create(Tables(spark, source_dir).bridge_events,
                                    f"{sinks.new_location(spark, 'conform')}/bridge_events",
                                    times=["timestamp_", "landed_at"])


def create_layer_table_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a raw namespace and load bridge logs as its first table."""
    loc = sinks.new_location(spark, "layer")
    ns = "raw_" + loc.rsplit("-", 1)[-1]
    return sinks.create_layer_table(Tables(spark, source_dir).bridge_events, ns, "bridge_events", loc)
