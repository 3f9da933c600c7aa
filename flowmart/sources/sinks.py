"""Idempotent writes and table checks for the layered warehouse.

Tables are Parquet directories (or catalog tables) addressed by path. Raw event
tables are partitioned by event date, so the key check of an incremental load
only reads the dates a batch touches (dynamic partition pruning).
"""

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.time import epoch_to_timestamp
from flowmart.functions.amounts import is_bad_amount
from flowmart.operators import windows as win
from flowmart.session import checkpoint_dir, stored

VERSION = "1"


class MissingColumnsError(ValueError):
    pass


class EmptyTableError(ValueError):
    pass


class DuplicateKeyError(ValueError):
    pass


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a written table (with its success marker or part files) is at ``path``."""
    return _exists(spark, path) and (_exists(spark, f"{path}/_SUCCESS") or bool(_list(spark, path)))


def _list(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def require_columns(df: DataFrame, columns, what: str = "table") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns {missing}")


# ---------------------------------------------------------------- validation

def validate_table(df: DataFrame, required=("transaction_hash", "log_index", "timestamp_", "entity", "token",
                                            "amount"),
                   keys=("transaction_hash", "log_index"), amount: str = "amount",
                   epoch: str = "timestamp_") -> DataFrame:
    """Check a raw log table and report it.

    Raises on a missing required column or an empty table. Otherwise returns one
    row: rows, distinct keys, repeated rows, unparsable amounts (not a
    non-negative integer of at most 38 digits after trimming) and epochs outside
    [1e9, 1e16]."""
    require_columns(df, list(required))
    if df.limit(1).count() == 0:
        raise EmptyTableError("table is empty")
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_bad_amount(amount)).alias("_bad"),
        F.count_if((F.col(epoch) < 1e9) | (F.col(epoch) > 1e16)).alias("_bt"))
    r = per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                    F.sum("_bad").alias("bad_amounts"), F.sum("_bt").alias("bad_times"))
    return r.select(F.col("rows").cast("long"), "distinct_keys",
                    (F.col("rows") - F.col("distinct_keys")).cast("long").alias("repeated_rows"),
                    F.col("bad_amounts").cast("long"), F.col("bad_times").cast("long"))


def observed_load(df: DataFrame, required=("transaction_hash", "log_index", "timestamp_", "entity", "token", "amount"),
                  amount: str = "amount", epoch: str = "timestamp_") -> tuple[DataFrame, Observation]:
    """``df`` with checks that are counted while it is written, without a scan of their own."""
    require_columns(df, list(required))
    checks = Observation()
    return df.observe(checks, F.count("*").alias("rows"), F.count_if(is_bad_amount(amount)).alias("bad_amounts"),
                      F.count_if(~F.col(epoch).between(10**9, 10**16)).alias("bad_times")), checks


def load_report(spark: SparkSession, checks: Observation) -> DataFrame:
    """One row of what ``observed_load`` counted. An empty load is an error."""
    counts = checks.get
    if not counts["rows"]:
        raise EmptyTableError("table is empty")
    return spark.createDataFrame([tuple(counts[c] for c in ("rows", "bad_amounts", "bad_times"))], "rows long, bad_amounts long, bad_times long")


# ---------------------------------------------------------------- incremental raw load

def touched_partitions(table: DataFrame, batch: DataFrame, partition_by: list[str]) -> DataFrame:
    """``table`` without the partitions that ``batch`` does not touch; those are not read.
    The batch's partition values come to the driver: they are as few as its folders."""
    for column in partition_by:
        values = [r[0] for r in batch.select(column).distinct().collect() if r[0] is not None]
        table = table.where(F.col(column).isin(values))
    return table


def append_new_keys(df: DataFrame, target: str, keys, partition_by: list[str] | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Create the table at ``target`` from ``df``, or append the rows of ``df`` whose
    key is not in it yet. Never updates; repeats inside one batch are kept. Raises
    when a key column is missing on either side. Returns the rows appended."""
    spark = df.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    require_columns(df, keys, "batch")
    part = list(partition_by or [])
    writer_cols = df.columns
    if not table_exists(spark, target):
        new = df
    else:
        existing = spark.read.format(fmt).load(target)
        require_columns(existing, keys, "target")
        join_keys = keys
        if part and all(c in existing.columns for c in part):
            join_keys, existing = part + keys, touched_partitions(existing, df, part)
        new = df.join(existing.select(*join_keys).distinct(), join_keys, "left_anti")
    out = new.select(*writer_cols)
    w = out.write.mode("append").format(fmt)
    if part:
        w = w.partitionBy(*part)
    w.save(target)
    return out


# ---------------------------------------------------------------- merge and ids

def check_unique(df: DataFrame, keys) -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if dup.count():
        raise DuplicateKeyError(f"batch repeats a key on {list(keys)}")


def merge_by_key(batch: DataFrame, target: DataFrame | None, keys) -> DataFrame:
    """Upsert: for each key in target or batch, the batch row if the key is in the
    batch, else the target row. Nothing is deleted; duplicate batch keys are an error."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    require_columns(batch, keys, "batch")
    check_unique(batch, keys)
    if target is None:
        return batch
    require_columns(target, keys, "target")
    cols = batch.columns
    b = batch.withColumn("_in_batch", F.lit(True))
    t = target.select(*[F.col(c) if c in target.columns else F.lit(None).cast(batch.schema[c].dataType).alias(c)
                        for c in cols])
    j = t.alias("t").join(b.alias("b"), keys, "full")
    pick = [F.col(k) for k in keys] + [
        F.when(F.col("b._in_batch").isNotNull(), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        for c in cols if c not in keys]
    return j.select(*pick).select(*cols)


def merge_into_new_location(batch: DataFrame, target_path: str | None, keys, out_path: str,
                            fmt: str = "parquet") -> DataFrame:
    """Merge ``batch`` into the table at ``target_path`` and write the result to
    ``out_path`` (never over the table being read)."""
    spark = batch.sparkSession
    target = spark.read.format(fmt).load(target_path) if target_path and table_exists(spark, target_path) else None
    merged = merge_by_key(batch, target, keys)
    merged.write.mode("errorifexists").format(fmt).save(out_path)
    return spark.read.format(fmt).load(out_path)


def merge_into_buckets(batch: DataFrame, path: str, keys, buckets: int = 64) -> DataFrame:
    """Upsert ``batch`` into the table at ``path``, which is kept in buckets by a hash of its
    keys. Only buckets with rows that are new or differ are written again, so a small batch
    costs little however large the table is, and merging a batch twice writes nothing. The
    first write fixes the number of buckets. Returns the table."""
    spark = batch.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    require_columns(batch, keys, "batch")
    check_unique(batch, keys)
    exists = table_exists(spark, path)
    if exists:
        table = spark.read.parquet(path)
        buckets = table.select("_buckets").first()[0]
    placed = batch.withColumns({"_buckets": F.lit(buckets), "_bucket": F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")})
    if exists:
        placed, columns = stored(placed), placed.columns
        touched = lambda df: table.where(F.col("_bucket").isin([r[0] for r in df.select("_bucket").distinct().collect()])).select(*columns)
        placed = stored(placed.exceptAll(touched(placed)))
        # stored first, as the write replaces the files that it reads
        placed = stored(placed.unionByName(touched(placed).join(placed.select(*keys), keys, "left_anti")))
    (placed.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_buckets", "_bucket").parquet(path))
    return spark.read.parquet(path).select(*batch.columns)


def append_with_ids(df: DataFrame, target: str, order: list[str], id_col: str = "id",
                    fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to ``target`` with consecutive ids after the target's current
    maximum (from 1 when empty or absent), following ``order``.

    Ids are a running count over a range-partitioned order (slice-local counts
    plus slice offsets), so no single task numbers the whole batch. Returns the
    appended rows."""
    spark = df.sparkSession
    start = 0
    if table_exists(spark, target):
        start = spark.read.format(fmt).load(target).agg(F.max(id_col)).first()[0] or 0
    counted = win.ordered_running_sum(df.withColumn("_one", F.lit(1).cast("long")), "_one", order, "_pos")
    out = counted.select((F.lit(start).cast("long") + F.col("_pos")).alias(id_col), *df.columns)
    out.write.mode("append").format(fmt).save(target)
    return spark.read.format(fmt).load(target).where(F.col(id_col) > start)


# ---------------------------------------------------------------- exports

def dated_export(df: DataFrame, root: str, as_of: str, fmt: str = "csv") -> DataFrame:
    """Write ``df`` as text files under partition ``as_of=<date>``, replacing only
    that partition; returns the rows read back from it with the same schema."""
    spark = df.sparkSession
    stamped = df.withColumn("as_of", F.lit(str(as_of)))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy("as_of").format(fmt).save(root))
    back = spark.read.format(fmt).option("header", True).schema(df.schema).load(f"{root}/as_of={as_of}")
    return back


def metrics_snapshot(tables: dict[str, DataFrame], scalars: dict, root: str, script: str,
                     generated_at: _dt.datetime | None = None) -> DataFrame:
    """Export summary tables and scalars as JSON documents: one stamped copy under
    ``<root>/<stamp>`` and one under ``<root>/latest`` (replaced). Each document is
    ``(name, row, generated_at, script, version)`` with the row as JSON text."""
    if not tables:
        raise ValueError("no tables to export")
    spark = next(iter(tables.values())).sparkSession
    at = generated_at or _dt.datetime.now(_dt.timezone.utc)
    docs = None
    for name, df in tables.items():
        d = df.select(F.lit(name).alias("name"), F.to_json(F.struct(*df.columns)).alias("row"))
        docs = d if docs is None else docs.unionByName(d)
    if scalars:
        srows = spark.createDataFrame([("scalars", json.dumps(scalars, default=str, sort_keys=True))],
                                      "name string, row string")
        docs = docs.unionByName(srows)
    docs = docs.select("name", "row", F.lit(at.isoformat()).alias("generated_at"),
                       F.lit(script).alias("script"), F.lit(VERSION).alias("version"))
    stamp = at.strftime("%Y%m%dT%H%M%S")
    docs.write.mode("overwrite").json(f"{root}/{stamp}")
    spark.read.schema(docs.schema).json(f"{root}/{stamp}").write.mode("overwrite").json(f"{root}/latest")
    return spark.read.schema(docs.schema).json(f"{root}/latest")


# ---------------------------------------------------------------- catalog tables

def create_layer_table(df: DataFrame, namespace: str, table: str, location: str | None = None) -> DataFrame:
    """Create the namespace if absent and load ``df`` as the table's first content.
    A table that already has rows is refused; an existing empty table is loaded."""
    spark = df.sparkSession
    ns_loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{ns_loc}")
    name = f"`{namespace}`.`{table}`"
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        if spark.table(name).limit(1).count() > 0:
            raise ValueError(f"table {namespace}.{table} already has rows")
        df.write.mode("append").insertInto(name)
    else:
        df.write.mode("errorifexists").format("parquet").saveAsTable(f"{namespace}.{table}")
    return spark.table(name)


def conform_table(df: DataFrame, times=()) -> DataFrame:
    """Lower-case column names and turn the columns declared in ``times`` into timestamps:
    numbers as epochs of any unit, text as an epoch or an ISO time (else null). All other
    columns keep their type and values."""
    declared = {c.lower() for c in times}
    out = df.toDF(*[c.lower() for c in df.columns])
    for name, kind in out.dtypes:
        if name not in declared or kind == "timestamp":
            continue
        if kind == "string":
            epoch = F.expr(f"try_cast(trim(`{name}`) as bigint)")
            value = F.coalesce(epoch_to_timestamp(epoch), F.try_to_timestamp(F.col(name)))
        elif kind == "date":
            value = F.col(name).cast("timestamp")
        else:
            value = epoch_to_timestamp(F.col(name))
        out = out.withColumn(name, value)
    return out


def conform_and_create(df: DataFrame, path: str, times=(), fmt: str = "parquet") -> DataFrame:
    """Conform ``df`` and create the table at ``path`` if absent; returns the table."""
    spark = df.sparkSession
    if not table_exists(spark, path):
        conform_table(df, times).write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)
