"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Grades from 0 (clean) up share one weight per term; ordered thresholds separate them:
``P(grade > j) = sigmoid(w . x - threshold_j)``. The expected severity is the sum of
these probabilities. Terms are lower-case words and the beginnings of words, which catch
inflected and compound forms; a term's feature is the logarithm of one plus its count.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import filter_texts, labelled_sample, read_table, whole_text

WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that count as terms, in letters.
STEMS = range(3, 9)
#: Labelled documents that the model is fitted on, at most.
FIT_ROWS = 20_000
#: Terms that the model weighs, at most: those that tell toxic documents apart best.
TERMS = 400
#: A term must occur in this many of the toxic documents.
LEAST_DOCUMENTS = 4
CACHED_WORDS = 200_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class TermsOfWord(dict):
    """The places of a word's terms in the model's vocabulary; most words have none."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> tuple[int, ...]:
        names = {word, *(word[:n] + "*" for n in STEMS if n <= len(word))}
        found = tuple(sorted(self.terms[n] for n in names if n in self.terms))
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def counts(self, text: str) -> Counter:
        return Counter(i for found in filter(None, map(self.__getitem__, WORD.findall(text.lower()))) for i in found)


@dataclass
class SeverityModel:
    terms: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: list[str], lookup: TermsOfWord) -> np.ndarray:
        """``P(grade > j)`` for each text (rows) and threshold (columns)."""
        sums = np.array([sum(self.weights[i] * np.log1p(n) for i, n in lookup.counts(t).items()) for t in texts])
        return sigmoid(sums[:, None] - self.thresholds)


def fit_thresholds(features: np.ndarray, grades: np.ndarray, penalty: float = 1e-4,
                   steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds, by gradient ascent on the likelihood.

    Toxic rows, which are rare, weigh a third as much as clean ones in sum. Thresholds are the first one plus positive gaps, so their order can't change."""
    top, (count, width) = int(grades.max()), features.shape
    rows = np.arange(count)
    toxic = grades > 0
    share = np.where(toxic, 0.25 / max(1, toxic.sum()), 0.75 / max(1, (~toxic).sum()))
    over = np.clip(share @ (grades[:, None] > np.arange(top)), 1e-3, 1 - 1e-3)
    start = np.log(1 / over - 1)
    params = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    cuts = lambda p: p[width] + np.concatenate([[0], np.cumsum(np.exp(p[width + 1:]))])
    for step in range(1, steps + 1):
        inner = sigmoid((features @ params[:width])[:, None] - cuts(params))
        above = np.hstack([np.ones((count, 1)), inner, np.zeros((count, 1))])
        likelihood = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-9)
        slope = above * (1 - above)
        lower, upper = (share * slope[rows, grades + j] / likelihood for j in (0, 1))
        by_cut = (np.bincount(grades + 1, upper, top + 2) - np.bincount(grades, lower, top + 2))[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        ascent = np.concatenate([features.T @ (lower - upper), later[:1], later[1:] * np.exp(params[width + 1:])])
        ascent[:width] -= penalty * params[:width]
        mean, square = 0.9 * mean + 0.1 * ascent, 0.999 * square + 0.001 * ascent**2
        params += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:width], cuts(params)


def telling_terms(sample: DataFrame) -> list[str]:
    """The terms whose share of documents differs most between toxic and clean ones."""
    toxic, clean = sample.agg(F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)).first()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    in_toxic, in_clean = (F.col("in_toxic") + 0.5) / (toxic + 1.0), (F.col("in_clean") + 0.5) / (clean + 1.0)
    chosen = (
        sample.select("grade", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term")).where("term <> ''")
        .groupBy("term").agg(F.count_if(F.col("grade") > 0).alias("in_toxic"), F.count_if(F.col("grade") == 0).alias("in_clean"))
        .where(F.col("in_toxic") >= LEAST_DOCUMENTS)
        .withColumn("lead", (in_toxic - in_clean) / F.sqrt(in_toxic / (toxic + 1.0) + in_clean / (clean + 1.0)))
        .where("lead > 3").orderBy(F.desc("lead"), "term").limit(TERMS))
    return [row.term for row in chosen.collect()]


def fit_severity(sample: DataFrame) -> SeverityModel:
    """A model fitted on a bounded sample with a ``text`` and an integer ``grade`` from 0.

    Where the grades only say clean or toxic, toxic texts that use more of the telling
    terms than the median one count as grade 2. Without toxic rows or telling terms
    every text is clean."""
    terms = {t: i for i, t in enumerate(telling_terms(sample))}
    if not terms:
        return SeverityModel({}, np.zeros(0), np.array([30.0, 30.0]))

    def term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = TermsOfWord(terms)
        for batch in batches:
            counts = [lookup.counts(t) for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "places": [list(c) for c in counts],
                                "counts": [list(c.values()) for c in counts]})

    found = (sample.select("text", F.col("grade").cast("int"))
             .mapInPandas(term_counts, "grade int, places array<int>, counts array<int>").toPandas())
    grades = found["grade"].to_numpy().astype(int)
    features = np.zeros((len(found), len(terms)))
    for row, (places, counts) in enumerate(zip(found["places"], found["counts"], strict=True)):
        features[row, places] = np.log1p(counts)
    if grades.max() == 1:
        use = features.sum(1)
        grades = grades + ((grades == 1) & (use > np.median(use[grades == 1])))
    return SeverityModel(terms, *fit_thresholds(features, grades))


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, expected ``severity``, ``grade`` (the likeliest side of each threshold),
    ``p_toxic`` and ``toxic`` of every row; null and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = TermsOfWord(shared.value.terms)
        for batch in batches:
            over = shared.value.exceedance(list(batch["text"]), lookup)
            yield pd.DataFrame({"id": batch["id"], "severity": over.sum(1), "grade": (over >= 0.5).sum(1),
                                "p_toxic": over[:, 0], "toxic": over[:, 0] >= 0.5})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, severity double, grade int, p_toxic double, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are more likely clean than toxic, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge():
        lookup = TermsOfWord(shared.value.terms)
        return lambda texts: shared.value.exceedance(texts, lookup)[:, 0] < 0.5

    return filter_texts(docs, judge, text_col)


def document_model(spark: SparkSession, source_dir: str, docs: DataFrame) -> SeverityModel:
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return fit_severity(labelled_sample(docs, labels, FIT_ROWS))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity of every document, learned from the documents labelled as toxic or not."""
    docs = read_table(spark, source_dir, "documents")
    return score_severity(docs, document_model(spark, source_dir, docs)).withColumnRenamed("id", "doc_id")
