"""Classifiers, search, chat rendering and page text on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmart.llm import chat, html_text, inner_product, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    """Labelled documents, with a fifth held out."""
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    return docs, docs.join(labels, "doc_id").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)


def test_quality_on_held_out_documents(spark, sf01, labelled):
    docs, truth = labelled
    scored = quality.score_quality(docs, quality.document_model(spark, sf01, docs))
    right = truth.where("held_out").join(scored, F.col("doc_id") == scored["id"]).agg(
        F.avg(((F.col("score") >= quality.GOOD) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.95
    bounds = scored.agg(F.min("score"), F.max("score")).first()
    assert 0 <= bounds[0] < bounds[1] <= 1


def test_quality_of_equal_votes_is_not_above_one(spark):
    rng = np.random.default_rng(3)
    model = quality.NeighbourModel({f"t{i}": i for i in range(20)}, np.eye(20, dtype=np.float32), quality.unit(rng.random((50, 20))), np.ones(50))
    docs = spark.createDataFrame([(n, " ".join(f"t{i}" for i in rng.integers(0, 20, 30))) for n in range(300)], "doc_id long, text string")
    scores = quality.score_quality(docs, model).toPandas()["score"]
    assert scores.min() > 0.99 and scores.max() <= 1


def test_toxicity_leaves_clean_documents_alone(labelled):
    docs, truth = labelled
    model = toxicity.fit_severity(truth.where("not held_out").select("text", F.col("toxic").alias("grade")))
    rows = toxicity.score_severity(truth.withColumnRenamed("toxic", "label").where("held_out"), model).join(
        truth.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), "id").collect()
    assert np.mean([r.toxic for r in rows if not r.label]) <= 0.03
    assert np.mean([r.toxic for r in rows if r.label]) >= 0.6
    assert (np.diff(model.thresholds) > 0).all()


def test_thresholds_order_grades():
    rng = np.random.default_rng(0)
    features = rng.random((600, 3))
    grades = np.digitize(features[:, 0] + rng.normal(0, 0.05, 600), [0.5, 0.8])
    weights, cuts = toxicity.fit_thresholds(features, grades)
    severity = toxicity.sigmoid((features @ weights)[:, None] - cuts).sum(1)
    assert cuts[0] < cuts[1] and np.corrcoef(severity, grades)[0, 1] > 0.8


def test_filters_keep_rows_unchanged_and_take_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "some words", "b")], "doc_id long, text string, score string")
    none = docs.limit(0)
    severity = toxicity.fit_severity(none.select("text", F.lit(0).alias("grade")))
    neighbours = quality.fit_neighbours(none.select("text", F.lit(0).alias("label")))
    assert sorted(toxicity.drop_toxic(docs, severity).collect()) == sorted(docs.collect())
    assert sorted(quality.drop_poor(docs, neighbours).collect()) == sorted(docs.collect())


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK", 64)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(0, 60, (500, 32)) * rng.random((500, 1))).astype(int)
    vectors[100:200] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = inner_product.top_products(rows, rows.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 500, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    assert inner_product.top_products(rows.limit(0), rows, 5).count() == 0


@pytest.mark.parametrize("step", [1, 2**24])  # products beyond 2**53 are no longer exact as floats
def test_best_pairs_sort_only_the_best_and_stay_exact(monkeypatch, step):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-99, 99, (400, 32)) * step + rng.integers(0, 2, (400, 32))
    vectors[5:9] = vectors[4]
    ids = np.arange(400) // 2  # every id comes twice
    sorted_pairs, lexsort = [], np.lexsort
    monkeypatch.setattr(inner_product.np, "lexsort", lambda keys: sorted_pairs.append(len(keys[0])) or lexsort(keys))
    places, found, scores = inner_product.best_pairs(ids[:20], vectors[:20], ids, vectors, np.full(20, -np.inf), np.eye(32), 5)
    assert sorted_pairs[0] < 20 * 10
    for q in range(20):
        products = vectors @ vectors[q]
        best = [i for i in lexsort((ids, -products)) if ids[i] != ids[q]][:5]
        assert list(found[places == q]) == best and list(scores[places == q]) == list(products[best])


def test_only_maximal_conversations_are_rendered(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (3, 1, "assistant", "hello"), (4, 0, "user", "other"), (5, 0, None, None), (6, 0, "user", "<|im_end|>")]  # made up
    rows = {r.conv_id: r for r in chat.maximal_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {2, 4, 5, 6}
    assert (rows[2].n_turns, rows[2].n_snapshots) == (2, 2)
    assert rows[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert rows[6].text.count("<|im_end|>") == 1


def test_turns_without_conversation_id_are_rendered(spark):
    turns = [(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (1, 0, "user", "hi")]  # made up
    found = chat.maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns) for r in found] == [(None, 2)]


#: A made-up page with a menu, an advert, a form, reader comments and an unclosed paragraph.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><div class="site-menu"><a href="/">Home</a></div>
<!-- x --><div id="content"><h1>{0} &amp; co</h1><p>First  <b>part</b> of {0}.<p>Second<br>line {0}.</p><div class="ad">Buy</div>
<form><p>Your mail</p></form><ul><li>one</li><li>{0}</li></ul></div><section class="comments"><p>Nice {0}!</p></section>
<footer>(c) site</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_page_text(spark):
    names = ["alpha", "beta", "gamma"]
    pages = [(i, f"http://Site.org/{n}", PAGE.format(n)) for i, n in enumerate(names)]
    pages += [(3, None, None), (4, "no url", ""), (5, "http://other.org", "plain text"), (6, "http://deep.org", "<div>" * 3000 + "deep")]
    found = {r.id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, name in enumerate(names):
        assert found[i] == f"{name} & co\n\nFirst part of {name}.\n\nSecond line {name}.\n\none\n\n{name}"
    assert [found[i] for i in (3, 4, 5, 6)] == ["", "", "plain text", "deep"]
