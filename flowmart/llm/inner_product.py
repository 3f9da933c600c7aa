"""Exact top-k search by inner product over norm-sorted blocks.

Vectors are sorted by descending length and cut into blocks. A rotation onto the singular
directions of the whole table moves most of every vector's length into its first
coordinates, so a partial sum over these plus the Cauchy-Schwarz product of the two
remaining lengths bounds a score from above. Each query first gets a threshold from a
block of the longest vectors; then it visits only parts whose longest vector could beat
it. Exact products are computed for the queries and candidates of a block that the partial
bound leaves, all together, and only pairs that reach the threshold are sorted.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.common import read_table, saved

#: Candidates and queries that are multiplied at a time.
BLOCK, QUERIES = 2_048, 256
#: Parts into which the sorted candidates are dealt, at most; the length of the longest
#: vector of each is known to all tasks.
PARTS = 4_096
#: Rotated coordinates whose partial sum is computed for every pair.
HEAD = 24
ROWS = "ids binary, vectors binary"
RESULT = "query_id long, rank int, id long, score long"


def packed(batch: pd.DataFrame) -> dict[str, bytes]:
    return {"ids": batch["id"].to_numpy(np.int64).tobytes(),
            "vectors": np.concatenate(batch["vector"].to_list()).astype(np.int64).tobytes()}


def unpacked(row, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, np.int64).reshape(-1, width)


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, from its small matrix of second moments."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                part = np.concatenate(batch["vector"].to_list()).reshape(-1, width).astype(float)
                total += part.T @ part
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = (vectors.select("vector").mapInPandas(moments, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    out = np.zeros(width * width)
    out[cells["cell"]] = cells["value"]
    return np.linalg.eigh(out.reshape(width, width))[1][:, ::-1].copy()


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all pairs, as whole numbers.

    Floats hold whole numbers up to 2**53, and their matrix product is many times faster. The
    product of the two greatest lengths bounds every sum on the way."""
    reach = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0)
    if reach < 2**52:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def best_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               least: np.ndarray, axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, candidate places and scores of each query's ``k`` best candidates
    that reach its ``least`` score."""
    turned, candidates = queries @ axes, vectors @ axes
    rest = np.outer(np.linalg.norm(turned[:, HEAD:], axis=1), np.linalg.norm(candidates[:, HEAD:], axis=1))
    bound = turned[:, :HEAD] @ candidates[:, :HEAD].T + rest
    # one is more than the rounding error of the rotated sums
    near = (bound + 1 >= least[:, None]) & (ids != query_ids[:, None])
    asking, asked = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    products = exact_products(queries[asking], vectors[asked])
    near, least = near[np.ix_(asking, asked)], least[asking]
    if len(asked) > k:
        # a query's k-th best score here leaves few pairs to be sorted
        lowest = np.where(near, products, np.iinfo(np.int64).min)
        least = np.maximum(least, np.partition(lowest, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(near & (products >= least[:, None]))
    scores, rows, columns = products[rows, columns], asking[rows], asked[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], columns[rank < k], scores[rank < k]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` highest
    inner products with the rows of ``vectors``; all, if fewer.

    Both tables hold ``id`` (long) and ``vector`` (array of whole numbers, all of one
    length). Rows with the query's own id take no part. Ties go to the smaller id. Equal
    vectors under different ids all count. Empty tables give an empty result."""
    spark = vectors.sparkSession
    some = vectors.select(F.size("vector").alias("width")).first()
    if some is None:
        return spark.createDataFrame([], RESULT)
    width = some.width
    axes = rotation(vectors, width)
    parts = min(PARTS, -(-vectors.count() // BLOCK))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at:at + BLOCK]
                yield pd.DataFrame([{"part": TaskContext.get().partitionId(), "longest": rows["length"].max(), **packed(rows)}])

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # ids split vectors of equal length over parts
    order = [F.desc("length"), F.col("id")]
    candidates = saved(vectors.select("id", "vector", length.alias("length")).repartitionByRange(parts, *order)
                       .sortWithinPartitions(*order).mapInPandas(blocks, f"part int, longest double, {ROWS}"))
    reach = {r.part: r.longest for r in candidates.groupBy("part").agg(F.max("longest").alias("longest")).collect()}
    first = unpacked(candidates.where(F.col("part") == min(reach)).first(), width)

    def query_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                rows = packed(batch.iloc[at:at + QUERIES])
                ids, own = batch["id"].to_numpy(np.int64)[at:at + QUERIES], np.frombuffer(rows["vectors"], np.int64).reshape(-1, width)
                places, _, scores = best_pairs(ids, own, *first, np.full(len(ids), -np.inf), axes, k)
                last = np.full(len(ids), -np.inf)
                full = np.bincount(places, minlength=len(ids)) >= k
                last[full] = scores[np.searchsorted(places, np.flatnonzero(full), "right") - 1]
                lengths = np.linalg.norm(own, axis=1)
                visits = [p for p, longest in reach.items() if (lengths * longest + 1 >= last).any()]
                yield pd.DataFrame([{"visits": visits, "query_ids": rows["ids"], "queries": rows["vectors"], "least": last.tobytes()}])

    asked = (queries.select("id", "vector").mapInPandas(query_blocks, "visits array<int>, query_ids binary, queries binary, least binary")
             .select(F.explode("visits").alias("part"), "query_ids", "queries", "least"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids = np.frombuffer(row.query_ids, np.int64)
                ids, own = unpacked(row, width)
                places, found, scores = best_pairs(query_ids, np.frombuffer(row.queries, np.int64).reshape(-1, width), ids, own,
                                                   np.frombuffer(row.least), axes, k)
                yield pd.DataFrame({"query_id": query_ids[places], "id": ids[found], "score": scores})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (candidates.join(asked, "part").mapInPandas(score, "query_id long, id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding, in steps of 1/256."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, source_dir, "embeddings").where(F.col("embedding").isNotNull() & usable)
               .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    found = top_products(vectors, vectors.where(F.col("id") % 50 == 0), 5)
    return found.withColumnRenamed("id", "vec_id")
