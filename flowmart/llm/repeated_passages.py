"""Removal of word passages that an earlier document already holds.

Two documents share a passage of ``WINDOW`` words exactly if they share a window of that
many words. Each window is assigned to the run of ``GRAM`` words in it with the smallest
hash, its anchor, so equal windows have equal anchors wherever they stand. Segments whose
anchor occurs in several documents are dealt to shards by anchor. A shard indexes its
segments in a compressed FM-index: the words before all suffixes in their order, kept as a
wavelet matrix. Backward search gives how far the text before each position of a streamed
segment matches, and the suffixes that begin with a match of ``WINDOW`` words tell the
earliest document that holds it.

Work is done on groups of documents of bounded size. A segment that recurs in a group is
looked up once, and windows of very frequent anchors are dealt one by one, so a passage
that a large part of all documents share lands in no single task.
"""

from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import read_table, whole_text

WINDOW, GRAM = 13, 5
#: Bytes of text in a group of documents, about.
GROUP_BYTES = 8_000_000
#: Windows of anchors in more documents than this are dealt by their own words.
FREQUENT = 5_000
#: Most windows in a segment.
SEGMENT = WINDOW - GRAM + 1
#: Orders rows without an id after all others.
LAST = 2**63 - 1
#: Bytes of a word's hash that are sent to the shards.
HASH_BYTES = 6
FACTORS = np.random.default_rng(11).integers(1, 2**63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)

SEGMENTS = "key long, id long, text_key long, start int, windows int, words binary"
RANGES = "id long, text_key long, start int, stop int"


def split_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, and the text of each."""
    lists = pc.ascii_split_whitespace(texts.combine_chunks())
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    some = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(some), parent[some.to_numpy(zero_copy_only=False)]


def word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return hashes[coded.indices.to_numpy()]


def window_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for place, factor in enumerate(FACTORS):
        out += hashes[starts + place] * factor
    return out ^ out >> np.uint64(29)


def anchors(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of ``GRAM`` neighbouring words in each window."""
    grams = np.zeros(max(0, len(hashes) - GRAM + 1), np.uint64)
    for place in range(GRAM):
        grams += hashes[place:place + len(grams)] * FACTORS[place]
    grams ^= grams >> np.uint64(31)
    grams *= FACTORS[0]
    width = 1
    while width < SEGMENT:
        step = min(width, SEGMENT - width)
        grams, width = np.minimum(grams[:-step], grams[step:]), width + step
    return grams.view(np.int64)


def anchored_windows(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and the text of each word; start and anchor of all windows within a text."""
    words, parent = split_words(texts)
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), parent, np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = word_hashes(words)
    starts = np.flatnonzero(parent[:len(parent) - WINDOW + 1] == parent[WINDOW - 1:])
    return hashes, parent, starts, anchors(hashes)[starts]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column; the first row does."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def group_anchors(docs: pa.Table) -> pa.Table:
    """Each anchor of a group, and how many of its documents have it."""
    _, parent, starts, found = anchored_windows(docs["text"])
    text = parent[starts]
    first = changes(found, text) if len(found) else np.zeros(0, bool)
    pairs = pd.DataFrame({"anchor": found[first], "text": text[first]}).drop_duplicates()
    counts = pairs.groupby("anchor", sort=False).size()
    part = docs["part"][0].as_py()
    return pa.table({"part": np.full(len(counts), part, np.int64), "anchor": counts.index.to_numpy(np.int64),
                     "texts": counts.to_numpy(np.int64)})


def group_segments(docs: pa.Table, shared: pa.Table) -> pa.Table:
    """Segments of a group's documents whose anchor other documents have too. Of equal
    segments only that of the earliest document keeps its ``words``: the others repeat it."""
    hashes, parent, starts, found = anchored_windows(docs["text"]) if docs.num_rows else [np.zeros(0, np.int64)] * 4
    common = np.isin(found, shared["anchor"].to_numpy())
    starts, found = starts[common], found[common]
    if not len(starts):
        return pa.Table.from_pylist([], SEGMENT_SCHEMA)
    frequent = np.isin(found, shared["anchor"].to_numpy()[shared["frequent"].to_numpy()])
    # neighbouring windows with one anchor form a segment, cut where it grows too long
    new = changes(found, starts - np.arange(len(starts)), parent[starts])
    run = np.flatnonzero(new)[np.cumsum(new) - 1]
    new |= frequent | ((np.arange(len(starts)) - run) % SEGMENT == 0)
    first = np.flatnonzero(new)
    windows = np.diff([*first, len(starts)])
    begin, digest = starts[first], window_hashes(hashes, starts[first])
    key = np.where(frequent[first], digest.view(np.int64), found[first])
    same = digest * FACTORS[1] + window_hashes(hashes, begin + windows - 1) * FACTORS[2] + windows.astype(np.uint64)
    text = parent[begin]
    ids = docs["id"].to_numpy()[text]
    order = np.lexsort((ids, same))
    lead = np.flatnonzero(changes(same[order]))[np.cumsum(changes(same[order])) - 1]
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > ids[order][lead]
    lengths = np.where(later, 0, windows + WINDOW - 1)
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) + np.repeat(begin - ends + lengths, lengths)
    valid = pa.py_buffer(np.packbits(~later, bitorder="little"))
    offsets = pa.py_buffer(np.concatenate([[0], ends * HASH_BYTES]).astype(np.int32))
    sent = np.ascontiguousarray(hashes[places].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    words = pa.Array.from_buffers(pa.binary(), len(later), [valid, offsets, pa.py_buffer(sent)])
    text_start = np.searchsorted(parent, text)
    return pa.table([np.where(later, ids, key), ids, docs["text_key"].to_numpy()[text], (begin - text_start).astype(np.int32),
                     windows.astype(np.int32), words], SEGMENT_SCHEMA)


SEGMENT_SCHEMA = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()),
                            ("windows", pa.int32()), ("words", pa.binary())])


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence, from one bit a level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((shift, packed, ones, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = self.descend(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, packed, ones, zeros in self.levels:
            word = positions >> 6
            below = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[word] + np.bitwise_count(packed[word] & below)
            positions = np.where(symbols >> shift & 1, zeros + rank, positions - rank)
        return positions

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.descend(symbols, positions) - self.first[symbols]


class PassageIndex:
    """FM-index of word sequences that each end with the symbol 0. Suffixes are ordered by
    their first 16 words, as far as backward search for ``WINDOW`` words needs it."""

    def __init__(self, symbols: np.ndarray):
        rank = symbols
        for step in (1, 2, 4):
            rank = np.unique(self.paired(rank, step), return_inverse=True)[1]
        self.suffixes = np.argsort(self.paired(rank, 8), kind="stable")
        counts = np.bincount(symbols)
        self.starts = np.cumsum(counts) - counts
        self.before = WaveletMatrix(symbols[self.suffixes - 1], len(counts))

    @staticmethod
    def paired(rank: np.ndarray, step: int) -> np.ndarray:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        return rank * (int(rank.max()) + 2) + after

    def matching_statistics(self, stream: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many words up to each end occur in the index in this order, ``limit`` at most,
        and the range of the suffixes that begin with them."""
        length, alive = np.zeros(len(ends), np.int64), np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        for step in range(limit):
            word = stream[ends[alive] - step]
            pair = self.before.count(np.tile(word, 2), np.concatenate([low[alive], high[alive]])) + np.tile(self.starts[word], 2)
            new_low, new_high = np.split(pair, 2)
            found = new_low < new_high
            alive = alive[found]
            low[alive], high[alive] = new_low[found], new_high[found]
            length[alive] += 1
        return length, low, high


def earliest(index: PassageIndex, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest id (one for each indexed word) in each range of suffixes. Ranges are equal
    or disjoint."""
    some, place = np.unique(low, return_inverse=True)
    stop = np.zeros(len(some), np.int64)
    stop[place] = high
    ordered = np.append(ids[index.suffixes], LAST)
    return np.minimum.reduceat(ordered, np.stack([some, stop], 1).ravel())[::2][place]


def repeated_ranges(segments: pa.Table) -> pa.Table:
    """The words of a shard's documents that an earlier document holds."""
    rows = segments.drop_columns(["words"]).to_pandas()
    given = segments["words"].is_valid().to_numpy()
    settled, rows = rows[~given], rows[given].reset_index(drop=True)
    whole = lambda part: part.assign(stop=part["start"] + part["windows"] + WINDOW - 1)
    found = [whole(settled)]
    if len(rows):
        coded = segments["words"].combine_chunks().drop_null().dictionary_encode()
        rows["segment"] = coded.indices.to_numpy()
        rows["first"] = rows.groupby("segment")["id"].transform("min")
        later = rows["id"] > rows["first"]
        found.append(whole(rows[later]))
        each = rows.drop_duplicates("segment").sort_values("segment")
        lengths = each["windows"].to_numpy(np.int64) + WINDOW  # with the closing symbol
        symbols = np.zeros(lengths.sum(), np.int64)
        inside = np.ones(len(symbols), bool)
        inside[np.cumsum(lengths) - 1] = False
        sent = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        words = np.pad(sent, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()
        symbols[inside] = np.unique(words, return_inverse=True)[1] + 1
        index, segment = PassageIndex(symbols), np.repeat(np.arange(len(lengths)), lengths)
        ids, begin = each["first"].to_numpy()[segment], np.cumsum(lengths) - lengths
        place = np.arange(len(symbols)) - begin[segment]
        ends = np.flatnonzero(inside & (place >= WINDOW - 1))
        length, low, high = index.matching_statistics(symbols, ends, WINDOW)
        if (length < WINDOW).any():
            raise AssertionError("an indexed window was not found")
        repeated = ends[earliest(index, ids, low, high) < ids[ends]] - WINDOW + 1
        if len(repeated):
            new = np.flatnonzero(changes(repeated - np.arange(len(repeated)), segment[repeated]))
            last = repeated[[*(new[1:] - 1), len(repeated) - 1]]
            ranges = pd.DataFrame({"segment": segment[repeated[new]], "at": place[repeated[new]], "end": place[last] + WINDOW})
            own = rows[~later].merge(ranges, on="segment")
            found.append(own.assign(start=own["start"] + own["at"], stop=own["start"] + own["end"]))
    columns = ["id", "text_key", "start", "stop"]
    return pa.Table.from_pandas(pd.concat([f[columns] for f in found]).astype({"start": "int32", "stop": "int32"}), preserve_index=False)


def kept_words(docs: pa.Table, ranges: pa.Table) -> pa.Table:
    """The documents of a group without the words in ``ranges``."""
    words, parent = split_words(docs["text"]) if docs.num_rows else (pa.array([], pa.string()), np.zeros(0, np.int64))
    total = np.bincount(parent, minlength=docs.num_rows)
    rows = pd.DataFrame({"id": docs["id"].to_numpy(), "text_key": docs["text_key"].to_numpy(), "begin": np.cumsum(total) - total})
    removed = rows.merge(ranges.select(["id", "text_key", "start", "stop"]).to_pandas(), on=["id", "text_key"])
    edges = np.bincount(removed["begin"] + removed["start"], minlength=len(words) + 1) - np.bincount(
        removed["begin"] + removed["stop"], minlength=len(words) + 1)
    keep = np.cumsum(edges)[:len(words)] == 0
    kept = np.bincount(parent[keep], minlength=docs.num_rows)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()), words.filter(pa.array(keep)))
    return pa.table({"id": docs["id"], "n_words": total.astype(np.int64), "n_removed": (total - kept).astype(np.int64),
                     "text": pc.binary_join(lists, " ")})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every row.

    A word goes if it lies in a window of ``WINDOW`` words that also stands in a row with a
    smaller id. Windows are judged on the texts as given. Words are split at ASCII white
    space and joined by one space. Ids are integers; rows without one count as the latest.
    Rows with equal ids don't repeat each other, so repeated rows have equal results. Null,
    empty and short texts lose nothing. A text must fit into a task's memory. Other columns
    are ignored; an empty table gives an empty result."""
    size = docs.agg(F.sum(F.octet_length(whole_text(text_col)).cast("long"))).first()[0] or 0
    groups = max(1, ceil(size / GROUP_BYTES))
    part = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST)).alias("id"), whole_text(text_col).alias("text"))
    grouped = rows.select(part, "id", "text", F.xxhash64("text").alias("text_key")).groupBy("part")
    found = grouped.applyInArrow(group_anchors, "part long, anchor long, texts long")
    texts = F.expr("sum(texts) over (partition by anchor)")
    shared = found.withColumn("all", texts).where("all > 1").select("part", "anchor", (F.col("all") > FREQUENT).alias("frequent"))
    segments = grouped.cogroup(shared.groupBy("part")).applyInArrow(group_segments, SEGMENTS)
    ranges = (segments.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("shard")
              .applyInArrow(lambda table: repeated_ranges(table.drop_columns(["shard"])), RANGES))
    kept = grouped.cogroup(ranges.select(part, "*").groupBy("part")).applyInArrow(
        kept_words, "id long, n_words long, n_removed long, text string")
    return kept.withColumn("id", F.when(F.col("id") < LAST, F.col("id")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return without_repeats(read_table(spark, source_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
