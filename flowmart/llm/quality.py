"""Text quality by nearest-neighbour voting in a latent-semantic space.

Texts become weighted term vectors over words and runs of punctuation, which a truncated
singular value decomposition of the labelled sample maps to a few latent dimensions. The
labelled vectors are broadcast; every text is compared with all of them by blocked cosine
products, and its nearest neighbours vote with their similarity as weight.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import filter_texts, labelled_sample, read_table, whole_text

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
#: Labelled documents that are broadcast as neighbours, at most.
NEIGHBOURS = 8_000
#: Most frequent terms of the sample that span the term vectors, and latent dimensions.
TERMS, DIMENSIONS = 1_000, 48
VOTERS = 15
#: A document counts as good from this score on.
GOOD = 0.3
#: Texts compared with all neighbours at a time.
BLOCK = 256
#: A token that repeats the one before it counts as this term too.
AGAIN = " again"


def term_counts(text: str) -> Counter:
    tokens = TOKEN.findall(text)
    counts = Counter(tokens)
    if again := sum(map(eq, tokens, tokens[1:])):
        counts[AGAIN] = again
    return counts


@dataclass
class NeighbourModel:
    """``terms`` maps a term to its row of ``projection``; ``vectors`` have length 1."""

    terms: dict[str, int]
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, texts: list[str]) -> np.ndarray:
        return unit(term_matrix(texts, self.terms) @ self.projection)

    def score(self, texts: list[str]) -> np.ndarray:
        """The similarity-weighted share of nearest neighbours that are labelled 1; the
        share of all neighbours for a text without known terms."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        latent = self.latent(texts)
        alike = np.maximum(latent @ self.vectors.T, 0.01)
        if alike.shape[1] > VOTERS:
            nearest = np.argpartition(alike, -VOTERS, axis=1)[:, -VOTERS:]
        else:
            nearest = np.broadcast_to(np.arange(alike.shape[1]), alike.shape)
        weight = np.take_along_axis(alike, nearest, 1) ** 8
        votes = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return np.where(latent.any(1), votes, self.labels.mean())


def term_matrix(texts: list[str], terms: dict[str, int]) -> np.ndarray:
    """Square roots of the terms' shares of all tokens."""
    out = np.zeros((len(texts), len(terms)), np.float32)
    for row, text in enumerate(texts):
        counts = term_counts(text)
        known = counts.keys() & terms.keys()
        out[row, [terms[t] for t in known]] = [counts[t] for t in known]
        out[row] /= max(1, counts.total() - counts[AGAIN])
    return np.sqrt(out)


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_neighbours(sample: DataFrame) -> NeighbourModel:
    """Neighbours from a bounded sample with ``text`` and ``label`` (0 or 1). Without any
    rows, every text scores 0.5."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(term_counts(text.as_py()).keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen.keys(), pa.string()), "documents": list(seen.values())})

    frequent = (sample.select("text").mapInArrow(count, "term string, documents long").groupBy("term")
                .agg(F.sum("documents").alias("documents")).orderBy(F.desc("documents"), "term").limit(TERMS))
    terms = {row.term: i for i, row in enumerate(frequent.collect())}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                matrix = term_matrix(list(part["text"]), terms).astype(np.float16)
                yield pd.DataFrame({"label": part["label"], "terms": [row.tobytes() for row in matrix]})

    rows = sample.select("text", F.col("label").cast("int")).mapInPandas(vectors, "label int, terms binary").toPandas()
    matrix = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), len(terms)).astype(np.float32)
    if not matrix.size:
        return NeighbourModel({}, np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0))
    values, axes = np.linalg.eigh(matrix.T @ matrix)
    projection = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return NeighbourModel(terms, projection, unit(matrix @ projection), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                # shares of rounded sums may lie just above 1
                yield pd.DataFrame({"id": part["id"], "score": shared.value.score(list(part["text"])).clip(0, 1)})

    return rows.mapInPandas(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def drop_poor(docs: DataFrame, model: NeighbourModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score as good, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: lambda texts: shared.value.score(texts) >= GOOD, text_col)


def held_out() -> Column:
    """A fifth of the documents, by their id, which the fit never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_model(spark: SparkSession, source_dir: str, docs: DataFrame) -> NeighbourModel:
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    return fit_neighbours(labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), NEIGHBOURS))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents not held out."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_quality(docs, document_model(spark, source_dir, docs)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
