"""Toxicity scores by logistic regression over hashed words.

A document's features are its words, their stems of five and seven bytes, pairs of
neighbouring words and pairs with one word between them, hashed to a fixed number of
weights. FTRL-proximal fits them one document at a time: each weight has a learning
rate of its own, and an L1 penalty keeps most at zero, so the model is small enough to
send to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm.batches import with_computed
from tallyfs.llm.labelled import fold, labelled_sample
from tallyfs.llm.words import ALNUM, find_words, hash_ranges, mix, text_slices
from tallyfs.session import ship_package
from tallyfs.sources.tables import table_path

BITS = 20
SAMPLE_ROWS = 16_000
STEMS = (5, 7)


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, stem, pair and skip-pair; a feature may repeat."""
    words = find_words(column, ALNUM)
    text = np.repeat(np.arange(len(words)), np.diff(words.first))
    texts, features = [text], [mix(words.hashes, 10)]
    for n in STEMS:
        longer = words.ends - words.starts >= n
        at = words.starts[longer]
        texts.append(text[longer])
        features.append(mix(hash_ranges(words.lower, at, at + n), 10 + n))
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        texts.append(text[gap:][same])
        features.append(mix(words.hashes[:-gap] * np.uint64(3) + words.hashes[gap:], 20 + gap)[same])
    return np.concatenate(texts), (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_ftrl(documents: list[np.ndarray], labels: np.ndarray, passes: int = 5, rate: float = 0.5,
             smoothing: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept for documents given as arrays of distinct features."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, order = 0.0, np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(documents)):
            at = documents[i]
            zs, root = z[at], np.sqrt(n[at])
            w = -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((smoothing + root) / rate + l2)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / rate * w
            bias -= 0.01 * gradient
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smoothing + np.sqrt(n)) / rate + l2), bias


def _fit(frames):
    documents, labels = [], []
    for frame in frames:
        column = pa.array(frame.text, pa.string())
        for a, b in text_slices(column):
            text, feature = hashed_features(column.slice(a, b - a))
            order = np.argsort(text, kind="stable")
            parts = np.split(feature[order], np.searchsorted(text[order], np.arange(1, b - a)))
            documents += [np.unique(p) for p in parts]
        labels.append(frame.label.to_numpy())
    weights, bias = fit_ftrl(documents, np.concatenate(labels) if labels else np.zeros(0))
    used = np.flatnonzero(weights)
    yield pd.DataFrame({"feature": np.append(used, -1), "weight": np.append(weights[used], bias)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """The nonzero weights (feature, weight) fitted on at most ``rows`` labelled
    documents, at most 2^20; feature -1 is the intercept. Without labelled
    documents all scores are 0.5."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows)
    return sample.mapInPandas(_fit, "feature int, weight double").toPandas()


def _score(model, column: pa.Array) -> list:
    weights, bias = model
    text, feature = hashed_features(column)
    used = weights[feature] != 0
    seen = np.unique(text[used] << BITS | feature[used])
    total = np.bincount(seen >> BITS, weights[seen & ((1 << BITS) - 1)], minlength=len(column)) + bias
    return [pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))]


def score_toxicity(docs: DataFrame, model: pd.DataFrame, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of being toxic in ``score``.
    Null and empty texts get the intercept's."""
    weights = np.zeros(1 << BITS)
    used = model[model.feature >= 0]
    weights[used.feature] = used.weight
    shared = docs.sparkSession.sparkContext.broadcast((weights, float(model.weight[model.feature < 0].sum())))
    return with_computed(docs, text, f"`{score}` double", lambda column: _score(shared.value, column))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every whole document, learnt from three of four folds of ``labels``.

    Returns doc_id, held_out (the fold not learnt from), score and predicted (1 from
    a score of 0.3 on).
    """
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
