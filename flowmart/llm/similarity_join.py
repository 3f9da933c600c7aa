"""Jaccard similarity join of texts over word n-grams, by chosen paths.

Each run samples one token of every set by hashing, so that two sets of similarity J
share it with probability J. Sets that share a token fall into one bucket; buckets that
are too large are split again on a further sampled token. Small buckets are compared by
brute force with exact similarities. ``RUNS`` independent runs find a pair at the
threshold with a probability of 99.99 % if its buckets are split by one token only. Sets
that have been in a bucket split by two, where a pair meets less often, take part in
``MORE_RUNS`` further runs, which give the same probability. A pair is counted in the
first run in which it meets.

Texts with equal sets form one class and are compared once. Links are counted where they
are found and never written as pairs; what is passed on for grouping is one edge for each
set and bucket.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import document_key, keep_keys, read_table, saved, whole_text

WORDS, SIMILARITY = 5, 0.8
RUNS, MORE_RUNS, DEPTH = 6, 4, 2
#: Sets that are compared with each other at a time; larger buckets are split.
BLOCK = 1_024
#: Columns of the token matrix that are multiplied at a time.
COLUMNS = 4_096
CACHED_WORDS = 200_000
#: Odd multipliers of the hash functions that sample tokens, one for each run and depth.
SAMPLERS = np.random.default_rng(5).integers(1, 2**63, (RUNS + MORE_RUNS) * DEPTH, np.uint64) | np.uint64(1)
PLACES = np.random.default_rng(7).integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def token_set(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of the text's distinct runs of ``WORDS`` lower-case words, in order; a shorter
    text has one of all its words, an empty one has none."""
    words = text.lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if 0 < len(words) < WORDS:
        values = np.concatenate([values, np.zeros(WORDS - len(words), np.uint64)])
    count = max(0, len(values) - WORDS + 1)
    grams = np.zeros(count, np.uint64)
    for place, factor in enumerate(PLACES):
        grams += values[place:place + count] * factor
    grams ^= grams >> np.uint64(31)
    return np.unique((grams * PLACES[0]) >> np.uint64(32)).astype(np.uint32)


def sampled(tokens: np.ndarray) -> np.ndarray:
    """The token that each hash function samples from a set."""
    if not len(tokens):
        return np.zeros(len(SAMPLERS), np.int64)
    mixed = tokens.astype(np.uint64) + np.uint64(1)
    return np.array([tokens[np.argmin(mixed * factor)] for factor in SAMPLERS], np.int64)


def token_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                sets = [token_set(text, hashes) for text in part["text"]]
                yield pd.DataFrame({"row": part["row"], "id": part["id"], "tokens": [s.tobytes() for s in sets],
                                    "same": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                    "chosen": [sampled(s) for s in sets]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(run, f"row long, id {kind}, tokens binary, same binary, chosen array<long>")


def split_buckets(sets: DataFrame, first: int, last: int) -> DataFrame:
    """``row``, ``run`` and ``bucket`` of each set in the runs from ``first`` to ``last``:
    split until small or ``DEPTH`` deep. ``split`` tells those split by a further token."""
    live = sets.select("row", "chosen", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run"))
    token = lambda depth: F.get("chosen", F.col("run") * DEPTH + depth)
    live = live.withColumns({"bucket": F.xxhash64("run", token(0)), "split": F.lit(False)})
    for depth in range(1, DEPTH):
        live = saved(live)
        large = live.groupBy("bucket").count().where(F.col("count") > BLOCK)
        live = live.join(large, "bucket", "left").withColumns({
            "bucket": F.when(F.col("count").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", token(depth))),
            "split": F.col("split") | F.col("count").isNotNull()}).drop("count")
    return live.select("row", "run", "bucket", "split")


def final_buckets(sets: DataFrame) -> DataFrame:
    """``row``, ``run`` and ``bucket`` of each set in all its runs."""
    usual = saved(split_buckets(sets, 0, RUNS - 1))
    more = split_buckets(sets.join(usual.where("split").select("row").distinct(), "row"), RUNS, RUNS + MORE_RUNS - 1)
    return usual.unionByName(more).drop("split")


def shared_tokens(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common tokens of each pair of a left and a right set; both may be the
    same list."""
    sets, first = (left, 0) if left is right else (left + right, len(left))
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    place = np.cumsum(common) - 1
    keep = common[columns]
    rows, columns = rows[keep], place[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
        matrix = np.zeros((len(sets), COLUMNS), np.float32)
        matrix[rows[part], columns[part] - start] = 1
        out += matrix[:len(left)] @ matrix[first:].T
    return out


def local_minimum(linked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected with inside a bucket."""
    least = rows
    while True:
        spread = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(1))
        if (spread == least).all():
            return least
        least = spread


def compared(bucket: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Links of each set of a bucket that no earlier run has found, and the smallest row it
    is connected with. A bucket may hold two blocks of a larger one; then only pairs
    across them count."""
    first, second, run = (int(bucket[c][0]) for c in ("first", "second", "run"))
    left, right = (np.flatnonzero(bucket["block"] == b) for b in (first, second))
    sets, rows = [np.frombuffer(t, np.uint32) for t in bucket["tokens"]], bucket["row"]
    own = [sets[i] for i in left]
    common = shared_tokens(own, own if first == second else [sets[i] for i in right])
    lengths = np.array([len(x) for x in sets])
    linked = common >= SIMILARITY * (lengths[left][:, None] + lengths[right] - common) - 1e-3
    linked &= (rows[left][:, None] != rows[right])
    buckets = np.stack([b[:run] for b in bucket["buckets"]])
    fresh = linked.copy()
    for earlier in range(run):
        fresh &= buckets[left, earlier][:, None] != buckets[right, earlier]
    links, whole = np.zeros(len(rows), np.int64), np.zeros((len(rows), len(rows)), bool)
    links[left] = fresh @ bucket["size"][right]
    whole[np.ix_(left, right)] = linked
    if first != second:
        links[right] = bucket["size"][left] @ fresh
        whole[np.ix_(right, left)] = linked.T
    some = whole.any(1)
    return {"row": rows[some], "links": links[some], "least": local_minimum(whole, rows)[some]}


def compare_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares each bucket of a partition that is sorted by bucket."""
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        columns = {c: rows[c].to_numpy() for c in rows}
        change = np.zeros(len(rows) - 1, bool)
        for c in ("bucket", "first", "second"):
            change |= columns[c][1:] != columns[c][:-1]
        bounds = [0, *(np.flatnonzero(change) + 1), *([len(rows)] if batch is None else [])]
        found = [compared({c: v[a:b] for c, v in columns.items()}) for a, b in pairwise(bounds) if b - a > 1]
        if found:
            yield pd.DataFrame({c: np.concatenate([f[c] for f in found]) for c in found[0]})
        rest = None if batch is None else rows.iloc[bounds[-1]:]


def connected(edges: DataFrame) -> DataFrame:
    """``row`` and ``group`` (smallest row connected with it) of each row with an edge from
    ``row`` to a smaller or equal ``least``, by alternating star contraction."""
    edges, before = saved(edges.where("row <> least").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("row", "least").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("row", F.col("least").alias("group"))
        before = state
        both = edges.unionByName(edges.select(F.col("least").alias("row"), F.col("row").alias("least")))
        nearest = both.groupBy("row").agg(F.least(F.min("least"), F.col("row")).alias("center"))
        # larger neighbours move to the smallest one
        edges = both.where("least > row").join(nearest, "row").select(F.col("least").alias("row"), F.col("center").alias("least")).distinct()
        nearest = edges.groupBy("row").agg(F.min("least").alias("center"))
        # so do smaller ones and the row itself
        joined = edges.join(nearest, "row")
        edges = saved(joined.select(F.explode(F.array(F.struct("row", F.col("center").alias("least")),
                                                      F.struct(F.col("least").alias("row"), F.col("center").alias("least")))).alias("edge"))
                      .select("edge.*").where("row <> least").distinct())


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its links to similar texts.

    Returns ``id``, ``class_id`` (smallest id with an equal token set), ``n_links`` (other
    rows with a similarity of at least ``SIMILARITY``, copies included), ``group_id`` (a
    ``class_id`` that is equal for all rows connected by links) and ``kept`` (one row of
    each group). Null and empty texts are similar to each other only. Repeated rows count
    as copies. An empty table gives an empty result."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                       whole_text(text_col).alias("text"))
    sets = saved(token_sets(rows))
    classes = saved(sets.groupBy("same").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("size"))
                    .select("same", F.col("first.id").alias("class_id"), F.col("first.row").alias("row"), "size"))
    placed = saved(final_buckets(sets.where(F.length("tokens") > 0).select("row", "chosen").join(classes.select("row"), "row")))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    visits = (placed.join(shared, "bucket", "left").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("run", "bucket", "sets"))).alias("visits"))
        .where(F.exists("visits", lambda v: v["sets"].isNotNull())))
    blocks = F.ceil(F.col("visit.sets") / BLOCK).cast("int")
    members = (
        visits.join(classes.select("row", "size"), "row").join(sets.select("row", "tokens"), "row")
        .select("row", "size", "tokens", F.col("visits.bucket").alias("buckets"), F.explode("visits").alias("visit"))
        .where("visit.sets is not null").withColumn("block", F.pmod(F.hash("row"), blocks))
        .select("row", "size", "tokens", "buckets", "visit.run", "visit.bucket", "block",
                F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other"))
    place = ["bucket", "first", "second"]
    found = saved(members.repartition(*place).sortWithinPartitions(*place)
                  .mapInPandas(compare_buckets, "row long, links long, least long"))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    groups = connected(found.select("row", "least"))
    names = classes.select(F.col("row").alias("group"), F.col("class_id").alias("group_id"))
    described = (classes.join(links, "row", "left").join(groups.join(names, "group"), "row", "left")
                 .select("same", "class_id", F.col("row").alias("first"), "group_id",
                         (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return sets.select("same", "id", "row").join(described, "same").select(
        "id", "class_id", "n_links", F.coalesce("group_id", "class_id").alias("group_id"),
        (F.col("group_id").isNull() & (F.col("row") == F.col("first"))).alias("kept"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of similar texts, all columns unchanged."""
    keyed = docs.select(document_key(id_col, F.sha2(whole_text(text_col), 256)).alias("key"), F.col(f"`{text_col}`").alias("text"))
    kept = similar_texts(keyed, "key", "text").where("kept")
    return keep_keys(docs, kept.select(F.col("id").alias("key")), id_col, text_col)


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its near copies: class, group and number of links."""
    return similar_texts(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
