"""Token ids, packing and token files against the tokenizers library, on made-up texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowmart.llm import bpe, packing, token_files

WORD, BYTE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
#: Made-up texts with odd white space, other scripts, marks, special tokens and broken words.
TEXTS = [None, "", " ", "Hello, world!", "it's  don't\n\n x\n y \t", "ÉTÉ İx ΑΣ ΣΑΣ é ﬁ ½ 1234", "\x1c a\x1db\x85c\xa0d",
         "<|endoftext|> a<|endoftext|>b", "日本語 текст 🙂🙂", "***&&&!!", "long " * 9000]


def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_encoding_and_decoding_equal_the_library(spark, docs, path):
    tokenizer = library(path)
    found = {r.id: r for r in bpe.encoded(docs, path, decode=True).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, np.uint32).tolist() == ids, text
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_every_character_splits_like_the_library(path):
    tokenizer = library(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.Encoder(file.read())
    for code in [*range(0x600), *range(0x600, 0x11000, 41)]:
        if not 0xD800 <= code < 0xE000:
            text = f"ab{chr(code)}cD {chr(code)} x'{chr(code)} "
            assert np.frombuffer(own.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_whole_and_gapless(spark, docs):
    rows = packing.pack_texts(docs, WORD).toPandas().sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= packing.LENGTH and len(sizes) == -(-sizes.sum() // packing.LENGTH)
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    tokenizer = library(WORD)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    assert rows.groupby("id")["length"].sum().to_dict() == expected


def test_evolution_improves_on_a_poor_packing():
    lengths = [3000, 1096, 2500, 1596, 2000, 2096] * 20
    alone = np.arange(len(lengths))
    bins = packing.evolved(lengths, [alone], seed=1)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= packing.LENGTH and len(filled) <= 62


def test_shards_keep_every_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 50)
    lengths = np.random.default_rng(2).integers(1, packing.LENGTH + 1, 400).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "row long, length long").selectExpr("row", "row as id", "length")
    found = packing.pack_pieces(pieces).toPandas()
    assert sorted(found["id"]) == list(range(400))
    assert found.groupby("sequence_id")["length"].sum().max() <= packing.LENGTH


@pytest.mark.parametrize("symbols", [3, 50_000, 90_000])
def test_coder_round_trip(symbols):
    rng = np.random.default_rng(4)
    block = token_files.BLOCK
    blocks = np.stack([rng.integers(0, symbols, block), np.zeros(block, int), np.full(block, symbols - 1),
                       rng.zipf(1.3, block) % symbols, np.arange(block) % 3])
    frequencies = token_files.Frequencies(np.bincount(blocks.ravel(), minlength=symbols))
    codes = token_files.encode_blocks(blocks, frequencies)
    assert (token_files.decode_blocks(codes, frequencies) == blocks).all()
    assert len(codes[4]) < block / 8


def test_pieces_are_encoded_like_the_library():
    rng, tokenizer = np.random.default_rng(9), library(BYTE)
    with open(BYTE, encoding="utf-8") as file:
        encoder = token_files.piece_encoder(file.read())
    parts = [" ", " ", " ", "  ", "\n", "\t", "a", "the", "The", "'s", "don't", "12", ".", ",", "é", "ß", "\xa0", "\x85", "\x1c", "日本", "🙂",
             "<", "<|endoftext|>", "ing", "tion", "(", "--"]
    texts = ["", *("".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(3000)),
             *(f"ab{chr(c)}cD {chr(c)} x'{chr(c)}" for c in [*range(0x600), *range(0x600, 0x11000, 97)] if not 0xD800 <= c < 0xE000)]
    for text, ids in zip(texts, encoder.texts(texts), strict=True):
        assert np.frombuffer(ids.as_py(), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/ids", BYTE)
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("id").collect()
    tokenizer, start = library(BYTE), 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, np.uint32).tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_decoded_ids_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "LANES", 1)  # several rows a file
    docs = spark.createDataFrame([(i, f"number {i} " * 400) for i in range(20)] + [(None, "none"), (7, None)], "doc_id long, text string")
    token_files.write_token_files(docs.coalesce(1), f"{tmp_path}/ids", BYTE)
    assert spark.read.parquet(f"{tmp_path}/ids").count() > 2
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large files
    try:
        found = token_files.read_token_files(spark, f"{tmp_path}/ids")
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows = sorted(found.collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(22)]
    assert sorted(r.id for r in rows[1:]) == [r.id for r in rows[1:]] and rows[0].id is None


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encoded(none, WORD).count() == 0
    assert packing.pack_texts(none, WORD).count() == 0
    token_files.write_token_files(none, f"{tmp_path}/none", BYTE)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
