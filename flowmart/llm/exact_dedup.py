"""Exact deduplication that splits off frequent texts before shuffling.

A Misra-Gries summary (``freqItems``) over text digests names every digest held by more
than ``SUPPORT`` of all rows. Their exact counts and winners, at most ``1 / SUPPORT``
rows, are broadcast and settle all their copies where they lie. No remaining digest
holds more than that share, so an ordinary shuffle by digest stays even.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.common import document_key, keep_keys, read_table, saved, whole_text

SUPPORT = 1 / 1024


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Returns ``id``, ``keep_id`` (largest id among rows of equal text), ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one. If several rows share
    the largest id and the text, exactly one of them is kept. Null ids lose to all
    others. An empty table gives an empty result.
    """
    rows = saved(docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.sha2(whole_text(text_col), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")))
    named = rows.freqItems(["text_sha256"], SUPPORT).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    this = F.struct("id", "row")
    frequent = saved(
        rows.join(F.broadcast(named), "text_sha256")
        .groupBy("text_sha256").agg(F.max(this).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1"))
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = (
        rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
        .withColumns({"keep": F.max(this).over(same_text), "group_size": F.count("*").over(same_text)}))
    return settled.unionByName(others).select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    kept = text_groups(docs, id_col, text_col).where("kept")
    return keep_keys(docs, kept.select(document_key("id", F.col("text_sha256")).alias("key")), id_col, text_col)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the copy that stays: the one with the largest ``doc_id``."""
    groups = text_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumnRenamed("id", "doc_id")
