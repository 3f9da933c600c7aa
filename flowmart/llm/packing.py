"""Packing of tokenized documents into sequences by a grouping genetic algorithm.

Pieces of documents are dealt at random into shards of bounded size. On each shard,
islands evolve packings of their own: crossover injects whole well-filled bins of one
packing into another, removes the bins that hold the same pieces, and puts the displaced
pieces where they fit best. Between epochs every island's best packing migrates to the
next one. A packing with as few bins as the pieces' total length needs is optimal and
ends the search. Pieces in badly filled bins are pooled over shards and packed again until
one shard is left.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.bpe import encoder, slices
from flowmart.llm.common import read_table, saved, tokenizer_file, whole_text

LENGTH, END_ID = 4_096, 1
#: Pieces in a shard, about.
SHARD = 4_000
ISLANDS, EPOCHS, GENERATIONS, PACKINGS = 2, 2, 12, 4
#: Bins filled less than this are packed again with those of other shards.
WELL_FILLED = 0.995


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces of
    at most ``LENGTH`` ids, the end id included. Null and empty texts have the end id only."""
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))
    end = np.uint32(END_ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary.value)
        for keys, texts in slices(batches):
            found = []
            for key, text in zip(keys, texts, strict=True):
                ids = enc.encode(text) + end
                found += [(key, at // LENGTH, at, min(LENGTH, len(ids) // 4 - at), crc32(ids[4 * at:4 * (at + LENGTH)]))
                          for at in range(0, len(ids) // 4, LENGTH)]
            yield pa.RecordBatch.from_pydict(dict(zip(("id", "piece", "start", "length", "ids_crc32"), zip(*found), strict=True)), schema)

    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", pa.int64() if kind.simpleString() == "bigint" else pa.string()), ("piece", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return rows.mapInArrow(run, f"id {kind.simpleString()}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Bins of pieces; ``free`` finds the fullest bin that still takes a piece."""

    def __init__(self, lengths: list[int]):
        self.lengths, self.bins, self.room = lengths, {}, {}
        self.by_room: dict[int, list[int]] = {}
        self.free, self.next = 0, 0

    def open(self, pieces: list[int]) -> None:
        """A new bin with the given pieces."""
        self.bins[self.next] = pieces
        self.place(self.next, LENGTH - sum(self.lengths[p] for p in pieces))
        self.next += 1

    def place(self, bin_id: int, room: int) -> None:
        self.room[bin_id] = room
        self.by_room.setdefault(room, []).append(bin_id)
        self.free |= 1 << room

    def fit(self, pieces: list[int]) -> None:
        """Puts each piece, longest first, into the bin that it fills best, or a new one."""
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[piece]
            above = self.free >> size
            if not above:
                self.open([piece])
                continue
            room = size + (above & -above).bit_length() - 1
            alike = self.by_room[room]
            bin_id = alike.pop()
            if not alike:
                self.free ^= 1 << room
            self.bins[bin_id].append(piece)
            self.place(bin_id, room - size)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first, then less even filling, which leaves larger gaps to use."""
        return -len(self.bins), sum((LENGTH - r) ** 2 for r in self.room.values())

    def assignment(self) -> np.ndarray:
        out = np.zeros(len(self.lengths), np.int64)
        for number, pieces in enumerate(self.bins.values()):
            out[pieces] = number
        return out


def packed(lengths: list[int], groups: list[list[int]], rest: list[int]) -> Packing:
    out = Packing(lengths)
    for group in groups:
        out.open(list(group))
    out.fit(rest)
    return out


def from_assignment(lengths: list[int], bins: np.ndarray) -> Packing:
    order = np.argsort(bins, kind="stable")
    return packed(lengths, [g.tolist() for g in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)], [])


def crossed(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """``a`` with about half of the well-filled bins of ``b`` in place of its own."""
    injected = [p for i, p in b.bins.items() if b.room[i] <= (1 - WELL_FILLED) * LENGTH and rng.random() < 0.5]
    taken = {p for group in injected for p in group}
    whole = [group for group in a.bins.values() if taken.isdisjoint(group)]
    displaced = [p for group in a.bins.values() if not taken.isdisjoint(group) for p in group if p not in taken]
    return packed(a.lengths, injected + whole, displaced)


def evolved(lengths: list[int], elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing of an island after some generations, as each piece's bin."""
    fewest, rng = -(-sum(lengths) // LENGTH), np.random.default_rng(seed)
    everything = list(range(len(lengths)))
    population = [from_assignment(lengths, e) for e in elites] or [packed(lengths, [], everything)]
    best = max(population, key=Packing.fitness)
    if len(best.bins) == fewest:
        return best.assignment()
    while len(population) < PACKINGS:
        # a random tenth of the pieces is put last, so that packings differ
        late = rng.random(len(lengths)) < 0.1
        start = packed(lengths, [], np.flatnonzero(~late).tolist())
        start.fit(np.flatnonzero(late).tolist())
        population.append(start)
    for _ in range(GENERATIONS):
        i, j = rng.choice(len(population), 2, replace=False)
        population.append(crossed(population[i], population[j], rng))
        population.remove(min(population, key=Packing.fitness))
        best = max(population, key=Packing.fitness)
        if len(best.bins) == fewest:
            break
    return best.assignment()


def evolve_islands(rows: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``shard`` and ``length`` of pieces) with the ``bin`` of each in the
    shard's best packing."""
    kind = "row long, shard long, length long, island int, bin long, bins long"

    def epoch(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        elites = [group[c].to_numpy() for c in ("bin", "guest") if c in group]
        seed = int(group["shard"].iloc[0]) * ISLANDS + int(group["island"].iloc[0])
        bins = evolved(group["length"].tolist(), elites, seed)
        return group[["row", "shard", "length", "island"]].assign(bin=bins, bins=bins.max() + 1)

    islands = rows.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    for _ in range(EPOCHS):
        islands = saved(islands.groupBy("shard", "island").applyInPandas(epoch, kind))
        guests = islands.select("row", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bin").alias("guest"))
        best, islands = islands, islands.join(guests, ["row", "island"])
    winner = best.groupBy("shard").agg(F.min(F.struct("bins", "island")).alias("best")).select("shard", "best.island")
    return best.join(winner, ["shard", "island"]).select("row", "shard", "length", "bin")


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each. ``row`` identifies them."""
    place = ["row", "sequence_id"]
    placed = pieces.where(F.col("length") == LENGTH).select("row", (-1 - F.col("row")).alias("sequence_id"))
    rest = pieces.where(F.col("length") < LENGTH).select("row", "length")
    count, level = rest.count(), 0
    while count:
        shards = -(-count // SHARD)
        bins = evolve_islands(rest.withColumn("shard", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(shards))))
        bins = saved(bins.withColumn("sequence_id", F.lit(level * 2**56) + F.col("shard") * 2**14 + F.col("bin")))
        loose = bins.groupBy("sequence_id").agg(F.sum("length").alias("filled")).where(F.col("filled") < WELL_FILLED * LENGTH)
        again = saved(bins.join(loose, "sequence_id", "left_semi").select("row", "length")) if shards > 1 else None
        left = again.count() if shards > 1 else 0
        if left > count / 2:  # these lengths leave gaps in any packing
            left = 0
        settled = bins.join(loose, "sequence_id", "left_anti") if left else bins
        placed = placed.unionByName(settled.select(*place))
        rest, count, level = again, left, level + 1
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.join(placed, "row").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("row")


def pack_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's pieces with their places in sequences of at most ``LENGTH`` ids.

    Only documents longer than that are cut. Repeated rows are packed as often as they
    occur; an empty table gives an empty result."""
    pieces = token_pieces(docs, tokenizer_path, id_col, text_col)
    return pack_pieces(saved(pieces.withColumn("row", F.monotonically_increasing_id())))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    docs = read_table(spark, source_dir, "documents")
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")
