"""Exact and similar copies against brute force, on small made-up rows."""

import random
from itertools import combinations

import pytest

from flowmart.llm import exact_dedup, similarity_join

SCHEMA = "doc_id long, text string, key string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: exact and near copies, nulls, empty, short and long ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", "one two", "one two", "three", "x " * 5000]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(40, 120))
        out.append(" ".join(base))
        for edits in (0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return [(i, t, "k") for i, t in enumerate(out)]


def grams(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_text_groups(spark, texts):
    found = {r.id: r for r in exact_dedup.text_groups(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert len(found) == len(texts)
    for i, text, _ in texts:
        same = [j for j, other, _ in texts if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))


def test_frequent_text_is_settled_without_loss(spark):
    rows = [(i, "often" if i % 3 else f"t{i}", "k") for i in range(3000)]
    found = exact_dedup.text_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 3000
    assert {r.keep_id for r in found if r.group_size > 1} == {2999}


def test_drop_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (None, None, None), (3, "b", "z")], SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, "a", "y"), (None, None, None), (3, "b", "z")], key=str)


def test_similar_texts_equal_brute_force(spark, texts):
    sets = {i: grams(t) for i, t, _ in texts}
    links = dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    found = similarity_join.similar_texts(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.id: r.n_links for r in found} == links
    assert sum(r.kept for r in found) == len({r.group_id for r in found})


def test_chain_of_links_is_one_group(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "row long, least long")
    groups = {r.row: r.group for r in similarity_join.connected(edges).collect()}
    assert groups == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 8)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base, f"only{i}"]), "k") for i in range(30)]
    found = similarity_join.similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.n_links for r in found} == {29}
    assert sum(r.kept for r in found) == 1


def test_sets_of_split_buckets_take_part_in_more_runs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 8)
    runs = range(10)
    # made-up samples: sets 0 to 9 share each first token, and 0 and 1 the second one of the last run only
    sets = [(i, [t for run in runs for t in (run, 0 if run == 9 and i < 2 else 100 + i)]) for i in range(10)]
    sets += [(i, [1000 * i + place for place in range(20)]) for i in (10, 11)]
    found = similarity_join.final_buckets(spark.createDataFrame(sets, "row long, chosen array<long>")).collect()
    buckets = {i: {r.bucket for r in found if r.row == i} for i in range(12)}
    assert buckets[0] & buckets[1]
    assert [len(buckets[i]) for i in (0, 1, 10, 11)] == [10, 10, 6, 6]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.text_groups(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
    assert similarity_join.similar_texts(none).count() == 0
