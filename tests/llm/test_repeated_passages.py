"""Removal of repeated passages against a plain version, on made-up texts."""

import random
import re

import numpy as np
import pytest

from flowmart.llm import repeated_passages
from flowmart.llm.repeated_passages import WINDOW, PassageIndex, WaveletMatrix

SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, shared passages at odd places, a line that most of them hold,
    periodic text, null, empty and repeated rows, and rows without an id."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    line, passages = " ".join(rng.choices(words, k=20)), [rng.choices(words, k=rng.randint(11, 60)) for _ in range(8)]
    out = [None, "", " \n ", "x " * 3000, "x " * 14, "x " * 12, line, line]
    for _ in range(150):
        text = rng.choices(words, k=rng.randint(5, 90))
        if rng.random() < 0.5:
            at = rng.randrange(len(text))
            text[at:at] = rng.choice(passages)[rng.randint(0, 5):]
        out.append(rng.choice([" ", "\n", "\t \x0b"]).join(text) + (f"\n{line} " if rng.random() < 0.6 else ""))
    out += rng.sample(out, 20)
    keyed = [(i, t, "k") for i, t in enumerate(out)]
    rng.shuffle(keyed)
    return [*keyed, keyed[0], (None, line, None), (None, " ".join(passages[0] * 2), None)]


def expected(rows: list[tuple]) -> set:
    split = [(float("inf") if key is None else key, key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text, _ in rows]
    first = {}
    for order, _, words in split:
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at:at + WINDOW])
            first[window] = min(first.get(window, order), order)
    out = set()
    for order, key, words in split:
        gone = {at + i for at in range(len(words) - WINDOW + 1) if first[tuple(words[at:at + WINDOW])] < order for i in range(WINDOW)}
        out.add((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize(("group_bytes", "frequent"), [(10**9, 10**9), (4_000, 10**9), (4_000, 4)])
def test_removed_words_equal_a_plain_version(spark, rows, monkeypatch, group_bytes, frequent):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert set(map(tuple, found)) == expected(rows)


def test_counts_before_a_position():
    symbols = np.random.default_rng(1).integers(0, 37, 500)
    matrix, places = WaveletMatrix(symbols, 37), np.arange(501)
    for symbol in range(37):
        assert matrix.count(np.full(501, symbol), places).tolist() == [int((symbols[:p] == symbol).sum()) for p in places]


def test_matching_statistics():
    indexed = [1, 2, 3, 4, 5, 0, 3, 4, 9, 0]
    stream = np.array([2, 3, 4, 9, 1, 2, 5])
    length, low, high = PassageIndex(np.array(indexed)).matching_statistics(stream, np.arange(7), WINDOW)
    assert length.tolist() == [1, 2, 3, 3, 1, 2, 1]
    assert (high - low)[[0, 1, 2]].tolist() == [1, 1, 1]


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
