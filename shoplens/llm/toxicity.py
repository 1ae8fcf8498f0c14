"""Severity of abusive language by cumulative-link ordinal regression.

A text's grade runs from 0 (clean) to ``len(thresholds)``. One weight per feature (a
word or the beginning of one) is shared by all grades; ordered thresholds cut the score into grades:
``P(grade <= k) = sigmoid(threshold_k - score)``. The expected severity is the sum
of ``P(grade > k)`` over all thresholds.

Labels say only toxic or not, so toxic training texts are graded by how many
features they have that are typical of toxic texts. Training uses a bounded sample of
labelled texts (``max_train``); scoring covers every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SeverityModel:
    """Feature weights and ordered thresholds; without thresholds every text has grade 0."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: tuple[float, ...] = ()


def features(text: str | None) -> set[str]:
    """The text's distinct words, and the beginnings that inflected forms share.

    A beginning has 4 or 5 letters. If two or more words have it, it counts once more,
    marked ``2``; if four or more do, again, marked ``4``.
    """
    if not text:
        return set()
    words = set(WORD.findall(text.lower()))
    found = set(words)
    for letters in (4, 5):
        for start, n in Counter([w[:letters] for w in words]).items():
            found.add(start)
            if n > 1:
                found.add(start + "2")
                if n > 3:
                    found.add(start + "4")
    return found


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int, ridge: float = 1e-5,
                steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the ridge-penalised likelihood of ``grades``.

    ``rows`` hold the indices of each text's words. Thresholds are kept in order
    by fitting the logarithms of their gaps.
    """
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    at = np.repeat(np.arange(len(rows)), lengths)
    idx = np.concatenate(rows).astype(np.int64) if len(at) else np.zeros(0, np.int64)
    levels = int(grades.max())
    balance = np.bincount(grades, minlength=levels + 1).astype(float)
    share = np.cumsum(balance)[:-1] / balance.sum()
    start = np.log(share / (1 - share))
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)

    def cuts(p: np.ndarray) -> np.ndarray:
        return p[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(p[n_features + 1:]))])

    for step in range(1, steps + 1):
        theta = cuts(params)
        score = np.bincount(at, params[idx], len(rows))
        below = 1 / (1 + np.exp(-np.clip(theta[None, :] - score[:, None], -30, 30)))
        cum = np.concatenate([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))], axis=1)
        slope = cum * (1 - cum)
        take = np.arange(len(rows))
        mass = np.maximum(cum[take, grades + 1] - cum[take, grades], 1e-12)
        d_score = (slope[take, grades + 1] - slope[take, grades]) / mass / len(rows)
        d_theta = np.zeros(levels + 2)
        np.add.at(d_theta, grades + 1, -slope[take, grades + 1] / mass / len(rows))
        np.add.at(d_theta, grades, slope[take, grades] / mass / len(rows))
        d_theta = d_theta[1:-1]
        tails = np.cumsum(d_theta[::-1])[::-1]
        grad = np.concatenate([
            np.bincount(idx, d_score[at], n_features) + ridge * params[:n_features],
            tails[:1], tails[1:] * np.exp(params[n_features + 1:])])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        params = params - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return params[:n_features], cuts(params)


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_train: int = 20_000, max_features: int = 2_000,
                   min_texts: int = 5, min_evidence: float = 4.0,
                   min_odds: float = 2.0, grades: int = 3) -> SeverityModel:
    """Fit a model on at most ``max_train`` labelled texts, chosen by a hash of their id.

    A feature is used if its odds are higher in toxic than in clean texts by
    ``min_evidence`` standard errors and by ``min_odds`` (natural logarithm), so neither
    mislabelled texts teach rare words nor long texts common ones. Copies count once.
    Null labels are left out. An id with several labels counts as toxic if any of
    them says so. Without labelled texts of both kinds the model grades all texts 0.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_train))
    words_of = F.pandas_udf(lambda t: t.map(lambda x: sorted(features(x))), T.ArrayType(T.StringType()))
    sample = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # max_train ids
        .select("id", "toxic", words_of("text").alias("words"))
        .dropDuplicates(["toxic", "words"]), "severity_sample")
    sizes = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n1, n0 = sizes[0] or 0, sizes[1] or 0
    if not n1 or not n0:
        return SeverityModel()

    # evidence of a word: log odds of seeing it in toxic against clean texts, in standard errors
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    odds = F.log(a / (n1 - F.col("a") + 0.5)) - F.log(b / (n0 - F.col("b") + 0.5))
    error = F.sqrt(1 / a + 1 / b)
    vocabulary = (seen.where(F.col("a") + F.col("b") >= min_texts)
                  .select("word", (odds / error).alias("evidence"), odds.alias("odds"))
                  .where((F.col("evidence") >= min_evidence) & (F.col("odds") >= min_odds))
                  .orderBy(F.col("evidence").desc(), "word").limit(max_features).toPandas())
    if vocabulary.empty:
        return SeverityModel()
    index = {w: i for i, w in enumerate(vocabulary["word"])}

    pick = F.pandas_udf(lambda s: s.map(lambda ws: [index[w] for w in ws if w in index]), T.ArrayType(T.IntegerType()))
    table = sample.select("id", "toxic", F.size("words").alias("n"), pick("words").alias("at")).toPandas() \
        .sort_values(["id", "n"], ignore_index=True)
    rows = [np.asarray(x, dtype=np.int64) for x in table["at"]]
    toxic = table["toxic"].to_numpy() == 1
    found = np.array([len(r) for r in rows])
    edges = np.unique(np.quantile(found[toxic], np.arange(1, grades) / grades))
    grade = np.where(toxic, 1 + np.searchsorted(edges, found, side="left"), 0)
    grade = np.unique(grade, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(rows, grade, len(index))
    return SeverityModel(dict(zip(index, weights.tolist())), tuple(thresholds.tolist()))


def severity(model: SeverityModel, texts: pd.Series) -> pd.DataFrame:
    """Expected severity and probability of any grade above 0 for each text."""
    known = model.weights.keys()
    score = np.array([math.fsum(model.weights[w] for w in known & features(t)) for t in texts], dtype=float)
    above = 1 / (1 + np.exp(-np.clip(score[:, None] - np.asarray(model.thresholds)[None, :], -60, 60)))
    return pd.DataFrame({"severity": above.sum(axis=1),
                         "probability": above[:, 0] if model.thresholds else np.zeros(len(score))})


def score_toxicity(docs: DataFrame, model: SeverityModel, text_col: str = "text", cutoff: float = 0.5) -> DataFrame:
    """``docs`` with ``severity`` (expected grade), ``toxic_probability`` and ``is_toxic``.

    Null and empty texts get the score of a text without known features. Existing
    columns with these three names are replaced; all others, and repeated rows, stay.
    """
    @F.pandas_udf("severity double, probability double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield severity(model, texts)

    # non-deterministic only to keep the planner from running it again inside later filters
    both = scored.asNondeterministic()(F.col(text_col))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("severity", "toxic_probability", "is_toxic")]
    return docs.select(*kept, both.alias("severity")).select(
        *kept, F.col("severity.severity").alias("severity"), F.col("severity.probability").alias("toxic_probability"),
        (F.col("severity.probability") > cutoff).alias("is_toxic"))
