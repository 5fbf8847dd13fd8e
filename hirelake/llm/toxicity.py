"""Toxicity grades from a cumulative-link ordinal regression over sparse text features.

One weight vector is shared by all grades; ordered thresholds cut the score into
grades. A document's score is the sum of the weights of its distinct words, where
a word counts by itself and by its first letters, so that inflected and compound
forms are met too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import documents
from hirelake.plans.jobs import job

SAMPLE_PER_LABEL = 3_000      # labelled documents to fit on, toxic and clean each
N_FEATURES = 2 ** 20          # hashed features
N_SELECTED = 8_192            # features that enter the regression
STEMS = (4, 5, 7)             # letters of the stems that a word counts by
CACHED_WORDS = 500_000
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k])."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score the probabilities of exceeding grade 0, 1, ..."""
        return sigmoid(scores[:, None] - np.asarray(self.thresholds))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def word_features(word: str) -> list[int]:
    """The word itself and its stems of fixed lengths."""
    stems = [b"^" + word[:n].encode() for n in STEMS if len(word) >= n]
    return [zlib.crc32(x) % N_FEATURES for x in (word.encode(), *stems)]


def text_features(text: str) -> list[int]:
    """Hashed features of the distinct words of the whole text, repeats included."""
    return [f for word in set(WORD.findall(text.lower())) for f in word_features(word)]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and toxic flags of at most ``per_label`` documents of either label,
    picked by the hash of their id. The picked ids are few, so they are broadcast
    and the texts are not shuffled."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    picked = (labels.where("toxic = 1").orderBy(order, "doc_id").limit(per_label)
              .union(labels.where("toxic = 0").orderBy(order, "doc_id").limit(per_label)))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(text_features)

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "toxic", features("text").alias("features")).orderBy("doc_id").toPandas())
    return [np.asarray(x) for x in rows["features"]], rows["toxic"].to_numpy(dtype=np.int64)


def informative(rows: list[np.ndarray], toxic: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` features that are more frequent in toxic documents by the widest margin."""
    seen = np.zeros((2, N_FEATURES), np.int64)
    for r, t in zip(rows, toxic):
        seen[t, r] += 1
    size = [max(1, int((toxic == label).sum())) for label in (0, 1)]
    share = (seen[0] + seen[1]) / sum(size)
    error = np.sqrt(np.maximum(share * (1 - share) * (1 / size[0] + 1 / size[1]), 1e-12))
    z = (seen[1] / size[1] - seen[0] / size[0]) / error
    z[seen[0] + seen[1] < 3] = 0
    best = np.argsort(-z, kind="stable")[:n]
    return best[z[best] > 5]


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Grade 0 for clean documents; 1 or 2 for toxic ones, as the number of their
    features that are typical of toxic texts is up to or above the median."""
    typical = np.zeros(N_FEATURES, bool)
    typical[chosen] = True
    found = np.array([typical[r].sum() for r in rows])
    return np.where(toxic == 1, 1 + (found > np.median(found[toxic == 1])), 0)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, chosen: np.ndarray, n_grades: int = 3,
                penalty: float = 3e-4, steps: int = 1500) -> OrdinalModel:
    """Maximum likelihood of the proportional-odds model by accelerated proximal
    gradient steps; the L1 penalty leaves uninformative features without a weight.
    Weights are never negative: no amount of harmless text makes up for an insult.
    Clean and toxic documents count equally, however many of either there are."""
    column = np.full(N_FEATURES, -1)
    column[chosen] = np.arange(len(chosen))
    entries = [column[r][column[r] >= 0] for r in rows]
    at = np.repeat(np.arange(len(rows)), [len(e) for e in entries])
    of = np.concatenate([*entries, np.empty(0, int)]).astype(int)
    n, d = len(rows), len(chosen)
    share = np.where(grades > 0, 0.5 / max(1, (grades > 0).sum()), 0.5 / max(1, (grades == 0).sum()))
    cuts = n_grades - 1
    # Thresholds are a first one and positive gaps, so that they stay ordered.
    w, theta = np.zeros(d), np.array([1.0, *np.ones(cuts - 1)])
    # The largest curvature, by power iteration, bounds the steps.
    direction, curvature = np.ones(d), 1.0
    for _ in range(30):
        seen = np.bincount(at, weights=direction[of], minlength=n)
        direction = np.bincount(of, weights=(share * seen)[at], minlength=d)
        curvature = max(1e-9, float(np.linalg.norm(direction)))
        direction /= curvature
    rate = 1 / (0.5 * curvature + 1)
    previous_w, previous_theta = w, theta
    for step in range(steps):
        momentum = step / (step + 3)
        v, phi = w + momentum * (w - previous_w), theta + momentum * (theta - previous_theta)
        phi[1:] = np.maximum(phi[1:], 0.1)
        limits = np.cumsum(phi)
        score = np.bincount(at, weights=v[of], minlength=n)
        upper = np.where(grades < cuts, sigmoid(np.r_[limits, np.inf][grades] - score), 1.0)
        lower = np.where(grades > 0, sigmoid(np.r_[-np.inf, limits][grades] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = share * (d_upper - d_lower)                       # of the loss by the score
        by_limit = np.array([(share * d_lower)[grades == k + 1].sum() - (share * d_upper)[grades == k].sum()
                             for k in range(cuts)])
        previous_w, previous_theta = w, theta
        w = v - rate * np.bincount(of, weights=slope[at], minlength=d)
        w = np.maximum(w - rate * penalty, 0)
        theta = phi - rate * np.cumsum(by_limit[::-1])[::-1]
        theta[1:] = np.maximum(theta[1:], 0.1)
    return OrdinalModel({int(f): float(x) for f, x in zip(chosen, w) if x}, tuple(np.cumsum(theta).tolist()))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> OrdinalModel:
    """Fit on a bounded sample of the labelled documents. Without any label the
    model has no weights and grades every text 0."""
    rows, toxic = labelled_sample(docs, labels, per_label)
    if not len(rows) or toxic.min() == toxic.max():
        return OrdinalModel({}, (1.0, 2.0))
    chosen = informative(rows, toxic, N_SELECTED)
    return fit_ordinal(rows, severity_grades(rows, toxic, chosen), chosen)


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 2), ``grade`` (the most severe
    grade that is at least as likely as not) and ``toxic`` (grade above 0).

    Whole texts are read. Null and empty texts have the score of no words; repeated
    rows are graded alike; input columns with the added names are replaced.
    """
    @F.pandas_udf("severity double, grade int")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight, known = model.weights.get, {}

        def of(word: str) -> float:
            if word not in known:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                known[word] = sum(weight(f, 0.0) for f in word_features(word))
            return known[word]

        for texts in batches:
            scores = np.array([sum(map(of, set(WORD.findall((t or "").lower())))) for t in texts], dtype=float)
            above = model.above(scores)
            yield pd.DataFrame({"severity": above.sum(axis=1), "grade": (above >= 0.5).sum(axis=1).astype("int32")})

    columns = [c for c in docs.columns if c not in ("severity", "grade", "toxic")]
    return (docs.select(F.struct(*columns).alias("row"), grade(F.col(text)).alias("result"))
            .select("row.*", "result.*").withColumn("toxic", F.col("grade") > 0))


@job
def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity, the grade and the verdict for every document."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return grade_texts(docs.select("doc_id", "text"), train(docs, labels)).drop("text")
