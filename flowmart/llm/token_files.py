"""Compressed files of token ids, by an adaptive context-mixing range coder.

Ids are cut into blocks of ``BLOCK``, each coded from a fresh state and guarded by a
checksum. Order 2 and order 1 predict an id to be the one that last followed the two ids
before it, or the one before it. How likely that is right is learned in two contexts (the
order of the prediction with its recent success, and the block so far), whose estimates are
mixed. Any other id is coded by order 0: its frequency in the file row, which is stored with
it. Many blocks are coded side by side, one array element each.

A file holds rows of whole documents in ascending order of their ids, and files are
ordered by their number, so Spark writes, reads and recovers them like any table.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.bpe import BYTE_LEVEL_PATTERN, Encoder, encoder, slices
from flowmart.llm.common import read_table, tokenizer_file, whole_text
from flowmart.operators.joins import lookup_join
from flowmart.session import checkpoint_dir

#: Ids in a block, and blocks that are coded side by side, at most.
BLOCK, LANES = 2_048, 2_048
#: Places of a block for predictions after one id and after two.
SLOTS = 512
#: Contexts of a block by which predictions are judged: the order, and the success of the last three.
JUDGED = 16
#: Probabilities have 16 bits. ``CALM`` slows their learning, ``SURE`` keeps them from 0 and 1.
ONE, CALM, SURE = 2**16, 4, 256
#: The coder's 64-bit interval hands out 16 bits at a time.
WORD, TOP, WHOLE = np.uint64(16), np.uint64(2**48), np.uint64(2**64 - 1)
#: Texts are encoded in slices of about this many characters.
TEXT_CHARS = 24_000_000
#: Text whose white space both coders see alike, and pieces of visible Latin characters only.
QUICK = re.compile(r"[\t\n\r\x20-\x7e\xa1-\u024f]*")
PLAIN = r"^[\x21-\x7e\x{a1}-\x{24f}]+$"
FILE = ("part int, row int, ids array<string>, lengths array<long>, sizes array<int>, checksums array<long>, "
        "symbols binary, counts binary, data binary")


class Frequencies:
    """Shares of a file row's distinct ids in a whole of ``2**bits``, at least 1 each."""

    def __init__(self, counts: np.ndarray):
        self.bits = np.uint64(max(20, len(counts).bit_length() + 3))
        spare = (1 << int(self.bits)) - len(counts)
        self.share = 1 + counts.astype(np.uint64) * np.uint64(spare) // np.uint64(counts.sum())
        self.start = np.cumsum(self.share) - self.share
        kind = np.uint16 if len(counts) < ONE else np.uint32
        found = np.repeat(np.arange(len(counts), dtype=kind), self.share.astype(np.int64))
        self.symbol_at = np.pad(found, (0, (1 << int(self.bits)) - len(found)), mode="edge")


class Model:
    """Predictions of blocks that are coded side by side, and how often they are right."""

    def __init__(self, lanes: int, symbols: int):
        kind = np.uint16 if symbols < ONE - 1 else np.uint32
        self.first, self.second = np.arange(lanes) * SLOTS, np.arange(lanes, 2 * lanes) * SLOTS
        # predicted symbols plus 1, as 0 means none; those after two ids come behind those after one
        self.after = np.zeros(2 * lanes * SLOTS, kind)
        self.judged, self.judged_at = np.full(lanes * JUDGED, ONE // 8, np.int32), np.arange(lanes) * JUDGED
        self.so_far = np.full(lanes, ONE // 8, np.int32)
        self.last = self.before = self.success = np.zeros(lanes, np.int64)

    def expect(self) -> tuple[np.ndarray, np.ndarray]:
        """The predicted symbol plus 1, and the probability that it is right, both per lane."""
        mixed = self.last * 40_503
        self.one = self.first + (mixed >> 4 & SLOTS - 1)
        self.two = self.second + (mixed + self.before * 30_011 >> 4 & SLOTS - 1)
        second = self.after.take(self.two)
        seen = second > 0
        guess = np.where(seen, second, self.after.take(self.one))
        self.context = self.judged_at + (self.success + seen * 8)
        self.chance = self.judged.take(self.context)
        return guess, (self.chance + self.so_far >> 1).astype(np.uint64)

    def learn(self, symbols: np.ndarray, right: np.ndarray) -> None:
        aim = right * np.int32(ONE - 2 * SURE) + np.int32(SURE)
        self.judged[self.context] = self.chance + (aim - self.chance >> CALM)
        self.so_far += aim - self.so_far >> CALM
        self.after[self.one] = self.after[self.two] = (symbols + 1).astype(self.after.dtype)
        self.success = self.success * 2 + right & 7
        self.before, self.last = self.last, symbols


class Interval:
    """The coder's interval of each lane. ``settle`` finds the lanes whose next 16 bits are
    certain, after cutting intervals that became too narrow, and moves on by those bits."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, WHOLE, np.uint64)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self.low, self.range = self.low + start, width

    def settle(self) -> np.ndarray:
        tight = self.range <= TOP
        # an interval across a border is cut there, so that its first 16 bits are certain
        width = np.minimum(self.range, TOP - (self.low & TOP - np.uint64(1)))
        shift = tight * WORD
        self.low = self.low << shift
        self.range = np.where(tight, (width - np.uint64(1) << WORD) + np.uint64(ONE - 1), self.range)
        return tight


def encode_blocks(blocks: np.ndarray, frequencies: Frequencies) -> list[bytes]:
    """The code of each row of ``blocks``."""
    lanes, steps = blocks.shape
    model, interval, lane = Model(lanes, len(frequencies.share)), Interval(lanes), np.arange(lanes)
    size = 4 * steps + 8
    out, used = np.zeros(lanes * size, np.uint16), lane * size
    for symbols in np.ascontiguousarray(blocks.T):
        guess, chance = model.expect()
        right = guess == symbols + 1
        unit = interval.range >> WORD
        first = unit * chance
        part = unit * (np.uint64(ONE) - chance) >> frequencies.bits
        interval.narrow(np.where(right, np.uint64(0), first + part * frequencies.start.take(symbols)),
                        np.where(right, first, part * frequencies.share.take(symbols)))
        while interval.range.min() <= TOP:
            out[used] = interval.low >> np.uint64(48)
            used += interval.settle()
        model.learn(symbols, right)
    for shift in (48, 32, 16, 0):
        out[used] = interval.low >> np.uint64(shift) & np.uint64(0xFFFF)
        used += 1
    return [out[start:end].tobytes() for start, end in zip(lane * size, used, strict=True)]


def decode_blocks(codes: list[bytes], frequencies: Frequencies) -> np.ndarray:
    """The blocks that ``encode_blocks`` turned into ``codes``."""
    lanes = len(codes)
    words = np.zeros((lanes, max(map(len, codes)) // 2 + 4), np.uint16)
    for lane, code in enumerate(codes):
        words[lane, :len(code) // 2] = np.frombuffer(code, np.uint16)
    model, interval = Model(lanes, len(frequencies.share)), Interval(lanes)
    code = np.zeros(lanes, np.uint64)
    for place in range(4):
        code = (code << WORD) + words[:, place]
    read = np.arange(lanes) * words.shape[1] + 4
    out = np.zeros((BLOCK, lanes), np.int64)
    for step in range(BLOCK):
        guess, chance = model.expect()
        unit = interval.range >> WORD
        offset, first = code - interval.low, unit * chance
        right = offset < first
        part = unit * (np.uint64(ONE) - chance) >> frequencies.bits
        # a right guess has no place among the others; any will do for it
        place = np.where(right, np.uint64(0), offset - first) // part
        symbols = np.where(right, guess.astype(np.int64) - 1, frequencies.symbol_at.take(place.astype(np.int64)))
        interval.narrow(np.where(right, np.uint64(0), first + part * frequencies.start.take(symbols)),
                        np.where(right, first, part * frequencies.share.take(symbols)))
        while interval.range.min() <= TOP:
            settled = interval.settle()
            code = np.where(settled, (code << WORD) + words.take(read), code)
            read += settled
        model.learn(symbols, right)
        out[step] = symbols
    return np.ascontiguousarray(out.T)


def joined_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at single spaces, and how many pieces each has. Text around longer runs of
    white space stays in one piece, since a token may hold more than one space."""
    lists = pc.split_pattern(texts, " ")
    flat, counts = pc.list_flatten(lists), pc.list_value_length(lists).to_numpy()
    empty = pc.equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    first = np.zeros(len(flat), bool)
    first[np.cumsum(counts) - counts] = True
    if not (empty & ~first).any():
        return flat, counts
    cut = first | ~(empty | np.concatenate([[False], empty[:-1]]))
    offsets = pa.array(np.append(np.flatnonzero(cut), len(flat)), pa.int32())
    text = np.repeat(np.arange(len(counts)), counts)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, flat), " "), np.bincount(text[cut], minlength=len(counts))


class PieceEncoder:
    """Encodes texts like ``enc``, but each distinct piece between single spaces once, and plain
    pieces in Latin letters all together by a quicker coder.

    That coder merges any two neighbours that make up a token, where the tokenizer's rules name
    one pair for each. Both agree if a token, given as text, is encoded as itself; so tokens for
    which that is not so, and which no text can give, are left out of its table."""

    def __init__(self, enc: Encoder):
        self.enc, self.space = enc, "" if enc.drops_space else " "
        model, byte_of = enc.words.inner, {c: b for b, c in enumerate(enc.shown)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for i, token in enumerate(enc.names)
                 if token not in enc.special and (len(token) == 1 or [t.id for t in model.tokenize(token)] == [i])}
        self.quick = tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n"]

    def piece(self, text: str) -> bytes:
        if QUICK.fullmatch(text):
            return np.array(self.quick.encode_ordinary(text), np.uint32).tobytes()
        return self.enc.encode(text)

    def pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece with the space before it. None holds a special token."""
        plain = pc.match_substring_regex(pieces, PLAIN)
        lines = pieces.filter(plain)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), f"\n{self.space}")[0].as_py()
        ids = self.quick.encode_to_numpy(f"{self.space}{joined}\n") if len(lines) else np.zeros(0, np.uint32)
        ends = np.flatnonzero(ids == self.line_break)
        offsets = 4 * np.concatenate([[0], ends - np.arange(len(ends))])
        found = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != self.line_break])])
        rest = pieces.filter(pc.invert(plain)).to_pylist()
        other = pa.array([self.piece(self.space + piece) for piece in rest], pa.large_binary())
        chosen = plain.to_numpy(zero_copy_only=False)
        place = np.where(chosen, np.cumsum(chosen) - 1, len(ends) + np.cumsum(~chosen) - 1)
        return pa.concat_arrays([found, other]).take(pa.array(place))

    def texts(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        marked = {i: self.enc.encode(text) for i, text in enumerate(texts) if self.enc.marked(text)}
        flat, counts = joined_pieces(pa.array(["" if i in marked else text for i, text in enumerate(texts)], pa.string()))
        starts, coded = np.cumsum(counts) - counts, flat.dictionary_encode()
        codes, ids = coded.indices.to_numpy().astype(np.int64), self.pieces(coded.dictionary)
        if self.space:  # the first piece of a text has no space before it
            firsts = flat.take(pa.array(starts)).to_pylist()
            codes[starts] = len(ids) + np.arange(len(starts))
            ids = pa.concat_arrays([ids, pa.array(map(self.piece, firsts), pa.large_binary())])
        found = ids.take(pa.array(codes))
        offsets = np.frombuffer(found.buffers()[1], np.int64)[np.append(starts, len(codes))]
        ids = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), found.buffers()[2]])
        return pa.array([marked.get(i, found) for i, found in enumerate(ids.to_pylist())], pa.large_binary()) if marked else ids


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each tokenizer and Python worker."""
    return PieceEncoder(encoder(tokenizer_json))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the ids of all rows, each followed by ``end_id``, in ascending order of id.

    Null and empty texts have the end id only; repeated rows are written as often as they
    occur."""
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))
    end = np.uint32(end_id).tobytes()

    def row(number: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
        whole = np.frombuffer(b"".join(ids), np.uint32)
        counts = np.bincount(whole)
        symbols = np.flatnonzero(counts)
        place = np.zeros(len(counts), np.int64)
        place[symbols] = np.arange(len(symbols))
        blocks = np.pad(place[whole], (0, -len(whole) % BLOCK)).reshape(-1, BLOCK)
        frequencies = Frequencies(counts[symbols])
        codes = [c for at in range(0, len(blocks), LANES) for c in encode_blocks(blocks[at:at + LANES], frequencies)]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "row": pa.array([number], pa.int32()),
            "ids": [keys], "lengths": [[len(i) // 4 for i in ids]], "sizes": pa.array([list(map(len, codes))], pa.list_(pa.int32())),
            "checksums": [[crc32(b) for b in symbols[blocks].astype(np.uint32)]], "symbols": [symbols.astype(np.uint32).tobytes()],
            "counts": [counts[symbols].astype(np.uint32).tobytes()], "data": [b"".join(codes)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, number, keys, ids, size = piece_encoder(vocabulary.value), 0, [], [], 0
        for some, texts in slices(batches, TEXT_CHARS):
            for key, found in zip(some, enc.texts(texts), strict=True):
                found = found.as_py() + end
                if keys and size + len(found) // 4 > LANES * BLOCK:
                    yield row(number, keys, ids)
                    number, keys, ids, size = number + 1, [], [], 0
                keys.append(key)
                ids.append(found)
                size += len(found) // 4
        if keys:
            yield row(number, keys, ids)

    kind = f"array<{rows.schema['id'].dataType.simpleString()}>"
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, FILE.replace("ids array<string>", f"ids {kind}")).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers) of every written document. A damaged block is an error."""
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                ends = np.cumsum(row["sizes"])
                codes = [row["data"][e - n:e] for e, n in zip(ends, row["sizes"], strict=True)]
                symbols, counts = (np.frombuffer(row[c], np.uint32) for c in ("symbols", "counts"))
                frequencies = Frequencies(counts)
                blocks = symbols[np.concatenate([decode_blocks(codes[i:i + LANES], frequencies) for i in range(0, len(codes), LANES)])]
                if [crc32(b) for b in blocks] != row["checksums"]:
                    raise ValueError(f"damaged block in row {row['row']} of part {row['part']}")
                whole, lengths = blocks.tobytes(), np.array(row["lengths"])
                starts = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(row["ids"], batch.schema.field("ids").type.value_type), "start": row["first"] + starts, "n_tokens": lengths,
                    "ids": pa.array([whole[4 * s:4 * (s + n)] for s, n in zip(starts, lengths, strict=True)], pa.binary())})

    # one row for some millions of ids
    before = Window.orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    firsts = files.select("part", "row", total.alias("total")).select(
        "part", "row", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    # joined to the compressed rows, which are a fraction of the ids
    return lookup_join(files, firsts, ["part", "row"], "inner").mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as read back from token files in the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid4().hex}"
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
