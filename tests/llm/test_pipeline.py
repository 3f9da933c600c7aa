"""The whole corpus pipeline on made-up documents."""

import random

import corpus_pipeline
from flowmart.llm import similarity_join


def test_copies_go_and_the_rest_is_packed(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(20)]
    docs = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs += [(100 + i, t, "en", "copies", len(t)) for i, t in enumerate(texts[:5])]  # of these the largest id stays
    docs += [(200 + i, f"{t} more", "en", "near copies", len(t)) for i, t in enumerate(texts[10:15])]
    docs += [(300, None, None, None, None), (301, "", "", "", 0), (302, "word1 " * 9000, "en", "long", 54_000)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(rows["doc_id"])
    assert kept >= {*range(5, 10), *range(15, 20), *range(100, 105), 301, 302} and kept.isdisjoint(range(5))
    assert all((i in kept) != (190 + i in kept) for i in range(10, 15)) and len(kept) == 22
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 4096 and len(sizes) == -(-sizes.sum() // 4096)


def test_similar_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", "x"), (2, "A b c d e f g", "y"), (3, "other words", "z"), (None, None, None)],
                                 "doc_id long, text string, n_links string")
    kept = similarity_join.drop_similar(docs)
    assert kept.columns == docs.columns
    found = {r.doc_id: tuple(r) for r in kept.collect()}
    assert len(found) == 3 and {3, None} <= found.keys() and all(r in map(tuple, docs.collect()) for r in found.values())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
