"""Helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.session import checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled documents with the columns of ``labels``, ``text`` last.

    Ids are taken in the order of their hash, so a refit picks the same ones."""
    chosen = labels.dropna().orderBy(F.xxhash64(id_col), id_col).limit(rows)
    texts = docs.select(F.col(id_col), whole_text("text").alias("text"))
    return saved(F.broadcast(chosen).join(texts, id_col))


def filter_texts(docs: DataFrame, judge: Callable[[], Callable[[list[str]], np.ndarray]], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes. Each task calls ``judge`` once for
    the function that says which of some texts do; null is judged as empty."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array(passes([t or "" for t in part.column(place).to_pylist()])))

    return docs.mapInArrow(run, docs.schema)


def document_key(id_col: str, text_digest: Column) -> Column:
    """A key of the row's id and text, whatever the type of the id."""
    return F.sha2(F.concat_ws(" ", text_digest, F.col(f"`{id_col}`").cast("string")), 256)


def keep_keys(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of ``docs`` for each ``key`` in ``keys``, all columns unchanged."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         document_key(id_col, F.sha2(whole_text(text_col), 256)).alias("key"))
    return packed.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
