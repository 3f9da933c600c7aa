"""Readers of landed API responses (JSON documents, one per line or file).

Indexer pages look like ``{"data": {"<entity>": [ {...}, ... ]}, "errors": [...]}``;
cursor-paged explorer responses like ``{"items": [...], "next_page_params": {...}}``;
application envelopes carry metadata beside a ``transactions`` array. A page that
is not valid JSON, reports errors, or holds no list is malformed: the read fails on
it, or moves its text to a reject table on request, and never silently keeps a partial
result. Pages of another entity in the same folder are left to that entity's read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from flowmart.functions.structs import flatten_struct

CORRUPT, RAW = "_corrupt_record", "_raw_page"


class MalformedPageError(ValueError):
    pass


def _read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per page: its file, its text and the fields of ``schema``."""
    full = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    text = spark.read.text(path).select(F.col("_metadata.file_path").alias("_page"), F.col("value").alias(RAW))
    parsed = text.where(F.trim(RAW) != "").withColumn(
        "_doc", F.from_json(RAW, full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}))
    return parsed.select("_page", RAW, "_doc.*")


def _split(pages: DataFrame, malformed, on_malformed: str, reject_path: str | None) -> DataFrame:
    flagged = pages.withColumn("_bad", malformed)
    if on_malformed == "fail":
        if flagged.where("_bad").limit(1).count():
            raise MalformedPageError("a landed page is malformed")
    elif on_malformed == "quarantine":
        if reject_path:
            flagged.where("_bad").select("_page", F.col(RAW).alias("page")).write.mode("append").json(reject_path)
    else:
        raise ValueError(f"on_malformed must be fail or quarantine, not {on_malformed!r}")
    return flagged.where(~F.col("_bad")).drop("_bad", CORRUPT, RAW)


def read_entity_pages(spark: SparkSession, path: str, entity: str, item_schema: StructType,
                      rename: dict[str, str] | None = None, on_malformed: str = "fail",
                      reject_path: str | None = None) -> DataFrame:
    """Rows of ``data.<entity>[]`` across landed indexer pages.

    Each row keeps its page file and position (``_page``, ``_pos``), a stable
    tie-breaker when logs carry no index. ``rename`` maps source field names
    (e.g. ``transactionHash_``) to output names."""
    schema = StructType([
        StructField("data", StructType([StructField(entity, ArrayType(item_schema), True)]), True),
        StructField("errors", ArrayType(StructType([StructField("message", StringType(), True)])), True),
    ])
    pages = _read_json(spark, path, schema)
    items = F.col("data").getField(entity)
    held = F.json_object_keys(F.get_json_object(RAW, "$.data"))
    of_other = F.coalesce((F.size(held) > 0) & ~F.array_contains(held, entity), F.lit(False))
    malformed = (F.col(CORRUPT).isNotNull() | (items.isNull() & ~of_other)
                 | (F.coalesce(F.size("errors"), F.lit(0)) > 0))
    good = _split(pages, malformed, on_malformed, reject_path)
    rows = good.select("_page", F.posexplode(F.col("data").getField(entity)).alias("_pos", "_item"))
    out = rows.select("_page", "_pos", "_item.*")
    for src, dst in (rename or {}).items():
        out = out.withColumnRenamed(src, dst)
    return out


def read_cursor_pages(spark: SparkSession, path: str, item_schema: StructType, flatten: bool = True,
                      on_malformed: str = "fail", reject_path: str | None = None) -> DataFrame:
    """Flattened rows of ``items[]`` across cursor-paged responses; nested objects
    become ``<field>_<sub>`` columns."""
    schema = StructType([StructField("items", ArrayType(item_schema), True),
                         StructField("next_page_params", StructType([
                             StructField("block_number", StringType(), True),
                             StructField("index", StringType(), True)]), True)])
    pages = _read_json(spark, path, schema)
    good = _split(pages, F.col(CORRUPT).isNotNull() | F.col("items").isNull(), on_malformed, reject_path)
    out = good.select("_page", F.inline("items"))
    if flatten:
        for field in item_schema.fields:
            if isinstance(field.dataType, StructType):
                out = flatten_struct(out, field.name)
    return out


def read_envelope(spark: SparkSession, path: str, meta_schema: StructType, tx_schema: StructType,
                  copy_meta: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split application documents into transaction rows and one metadata row per
    document (with the number of transactions). ``copy_meta`` fields are repeated
    on each transaction row. A document without a transaction list is malformed."""
    schema = StructType(meta_schema.fields + [StructField("transactions", ArrayType(tx_schema), True)])
    docs = _read_json(spark, path, schema)
    good = _split(docs, F.col(CORRUPT).isNotNull() | F.col("transactions").isNull(), "fail", None)
    meta_cols = [f.name for f in meta_schema.fields]
    meta = good.select("_page", *meta_cols, F.coalesce(F.size("transactions"), F.lit(0)).alias("transaction_rows"))
    txs = good.select("_page", *copy_meta, F.inline("transactions"))
    return txs, meta


def read_table_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Parallel scan of an application table export (one task per file split)."""
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
