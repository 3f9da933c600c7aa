"""Exact BPE encoding and decoding of whole texts, by forced boundaries.

Two neighbouring bytes that stand side by side in no vocabulary token can never be
merged, so every such pair marks a certain cut. White space gives the first cuts, the
pre-tokenizer's pattern and the remaining byte pairs the others. The fragments between
cuts are encoded independently and their ids concatenated; as fragments recur far more
often than texts, most of them come from a bounded cache.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import add

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from flowmart.llm.common import read_table, tokenizer_file, whole_text

#: White space as the tokenizers library sees it; Python's own class also holds U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTROL_SPACE = re.compile(r"[\x1c-\x1f]")
#: Pattern by which byte-level tokenizers split text unless their file holds another.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Up to this character, Python's case and letter tables equal the library's.
LATIN = re.compile(r"[\x00-\u024f]*")
CACHED_FRAGMENTS = 250_000
#: Texts are handed back in slices of about this many characters.
SLICE_CHARS = 4_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Encoder(dict):
    """Ids of text fragments, as little-endian 32-bit integers.

    Works for byte-level BPE files whose pattern either drops white space or attaches one
    space to the next word."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        self.words = Words(spec["model"])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.pieces = regex.compile(pattern).findall
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.drops_space = any(s["type"] == "Split" for s in steps)
        self.chunks = re.compile(f"[^{SPACE}]+" if self.drops_space else f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
        self.shown = byte_characters()
        self.names = [""] * self.library.get_vocab_size()
        for token, i in self.library.get_vocab().items():
            self.names[i] = token
        byte_of = {c: b for b, c in enumerate(self.shown)}
        special = set(self.special)
        self.raw = None if spec["decoder"] is None else [
            t.encode() if t in special else bytes(byte_of[c] for c in t) for t in self.names]

    def encode(self, text: str) -> bytes:
        if not self.drops_space and self.marked(text):  # white space before a special token ends there
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        plain = self.drops_space and not CONTROL_SPACE.search(text)
        return b"".join(map(self.__getitem__, text.split() if plain else self.chunks(text)))

    def marked(self, text: str) -> bool:
        """Whether the text holds a special token."""
        return any(s in text for s in self.special)

    def decode(self, ids: bytes) -> str:
        """What the library's ``decode(ids, skip_special_tokens=False)`` returns."""
        numbers = memoryview(ids).cast("I")
        if self.raw is None:
            return " ".join(map(self.names.__getitem__, numbers))
        return b"".join(map(self.raw.__getitem__, numbers)).decode("utf-8", "replace")

    def __missing__(self, chunk: str) -> bytes:
        if any(s in chunk for s in self.special):
            ids = self.library.encode(chunk, add_special_tokens=False).ids
            out = array("I", ids).tobytes()
        else:
            out = b"".join(map(self.words.__getitem__, self.split(chunk)))
        if len(self) < CACHED_FRAGMENTS:
            self[chunk] = out
        return out

    def split(self, chunk: str) -> list[str]:
        """The pre-tokenizer's pieces of a chunk, each byte as its printable character."""
        if LATIN.fullmatch(chunk):
            if self.lower:
                chunk = chunk.lower()
            if chunk.isascii() and chunk.isalpha():
                return [chunk]
            return [p if p.isascii() and p.isalnum() else "".join([self.shown[b] for b in p.encode()])
                    for p in self.pieces(chunk)]
        if self.library.normalizer:
            chunk = self.library.normalizer.normalize_str(chunk)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(chunk)]


class Words(dict):
    """Ids of the pre-tokenizer's pieces, cut wherever two bytes can't be merged."""

    def __init__(self, model: dict):
        super().__init__()
        ending = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.final = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=ending) if ending else self.inner
        self.joined = {a + b for token in model["vocab"] for a, b in pairwise(token.removesuffix(ending))}

    def __missing__(self, word: str) -> bytes:
        start, ids = 0, []
        if not self.joined.issuperset(map(add, word, word[1:])):
            for i in range(1, len(word)):
                if word[i - 1:i + 1] not in self.joined:
                    ids += [t.id for t in self.inner.tokenize(word[start:i])]
                    start = i
        ids += [t.id for t in self.final.tokenize(word[start:])]
        out = array("I", ids).tobytes()
        if len(self) < CACHED_FRAGMENTS:
            self[word] = out
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each tokenizer and Python worker."""
    return Encoder(tokenizer_json)


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of two-column batches, in slices of bounded size."""
    for batch in batches:
        keys, texts, chars = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            keys.append(key.as_py())
            texts.append(text.as_py())
            chars += len(texts[-1])
            if chars >= most:
                yield keys, texts
                keys, texts, chars = [], [], 0
        if keys:
            yield keys, texts


def encoded(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
            decode: bool = False) -> DataFrame:
    """``id``, ``ids`` (token ids as little-endian unsigned 32-bit integers) and, if asked
    for, ``decoded`` of every row. Null and empty texts have no ids and decode to an empty
    text; repeated rows stay repeated."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary.value)
        for keys, texts in slices(batches):
            ids = [enc.encode(t) for t in texts]
            out = {"id": keys, "ids": pa.array(ids, pa.binary())}
            if decode:
                out["decoded"] = pa.array([enc.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(run, f"id {kind}, ids binary" + ", decoded string" * decode)


def document_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    rows = encoded(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), decode=True)
    return rows.select(
        F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
