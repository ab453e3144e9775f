"""Document quality by a small convolutional network over bytes, in numpy.

A text is cut into chunks whose last bytes overlap with the next chunk, so every
position of the whole document is seen. Learned filters slide over the bytes of a
chunk and the chunk keeps the highest answer of each. A document's probability comes
from the mean and the highest answers of its chunks.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm.batches import with_computed
from tallyfs.llm.labelled import fold, labelled_sample
from tallyfs.llm.words import text_bytes
from tallyfs.session import ship_package
from tallyfs.sources.tables import table_path

FILTERS, WIDTH, CHUNK = 16, 4, 256
CHUNKS_AT_ONCE = 256
SAMPLE_ROWS = 6_000


def cut_chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts, one a row with WIDTH - 1 bytes of the next, and each
    text's first chunk. Ends are filled with zeros; an empty text is one such chunk."""
    data, bounds = text_bytes(column)
    counts = np.maximum(1, -(-np.diff(bounds) // CHUNK))
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(bounds[:-1], counts) + (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * CHUNK
    at = starts[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < np.repeat(bounds[1:], counts)[:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(at, len(data))], np.uint8(0)), first


class ByteNetwork:
    """``filters[k, byte]`` is what a byte at place k of a window adds to each filter."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {"filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                        "offset": np.zeros(FILTERS, np.float32),
                        "out": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def pool(self, chunks: np.ndarray, where: bool = False):
        """The highest answer of each filter in each chunk, and its position."""
        best = np.empty((len(chunks), FILTERS), np.float32)
        at = np.empty((len(chunks), FILTERS), np.int64) if where else None
        for a in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[a:a + CHUNKS_AT_ONCE]
            answers = np.take(self.weights["filters"][0], part[:, :CHUNK], axis=0)
            for k in range(1, WIDTH):
                answers += np.take(self.weights["filters"][k], part[:, k:k + CHUNK], axis=0)
            answers.max(axis=1, out=best[a:a + CHUNKS_AT_ONCE])
            if where:
                at[a:a + CHUNKS_AT_ONCE] = answers.argmax(axis=1)
        return np.maximum(best + self.weights["offset"], 0), at

    def combine(self, pooled: np.ndarray, first: np.ndarray):
        mean = np.add.reduceat(pooled, first[:-1]) / np.diff(first)[:, None]
        both = np.hstack([mean, np.maximum.reduceat(pooled, first[:-1])])
        return 1 / (1 + np.exp(-np.clip(both @ self.weights["out"] + self.weights["bias"], -30, 30))), both

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's probability of being good."""
        if not len(column):
            return np.zeros(0)
        chunks, first = cut_chunks(column)
        return self.combine(self.pool(chunks)[0], first)[0].astype(np.float64)

    def gradients(self, chunks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; only the positions that won a pool pass one on."""
        pooled, at = self.pool(chunks, where=True)
        p, both = self.combine(pooled, first)
        error = ((p - labels) / len(labels)).astype(np.float32)
        text = np.repeat(np.arange(len(labels)), np.diff(first))
        out = self.weights["out"]
        top = pooled >= both[text, FILTERS:]
        back = error[text, None] * (out[:FILTERS] / np.diff(first)[text, None] + out[FILTERS:] * top) * (pooled > 0)
        filters = np.empty_like(self.weights["filters"])
        column = np.arange(FILTERS)
        for k in range(WIDTH):
            cell = chunks[np.arange(len(chunks))[:, None], at + k].astype(np.int64) * FILTERS + column
            filters[k] = np.bincount(cell.ravel(), back.ravel(), minlength=256 * FILTERS).reshape(256, FILTERS)
        return {"filters": filters, "offset": back.sum(0), "out": error @ both, "bias": error.sum(keepdims=True)}

    def fit(self, column: pa.Array, labels: np.ndarray, least_steps: int = 1200, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on shuffled batches of documents, in whole passes over them. Without
        any document there is nothing to tell texts apart by, and all score 0.5."""
        if not len(labels):
            self.weights["out"][:] = self.weights["bias"][:] = 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        rng, step = np.random.default_rng(1), 0
        while len(labels) and step < least_steps:
            order = rng.permutation(len(labels))
            for a in range(0, len(order), batch):
                rows, step = order[a:a + batch], step + 1
                for k, g in self.gradients(*cut_chunks(column.take(pa.array(rows))), labels[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


def _fit(frames):
    frame = pd.concat([pd.DataFrame({"text": [], "label": []}), *frames])
    network = ByteNetwork()
    network.fit(pa.array(frame.text, pa.large_string()), frame.label.to_numpy(np.float32))
    yield pd.DataFrame({"weights": [pickle.dumps(network.weights)]})


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """A network fitted in one task on at most ``rows`` labelled documents (1: good).
    Without any it scores every text 0.5."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows)
    network = ByteNetwork()
    network.fit(pa.array([], pa.large_string()), np.zeros(0, np.float32))
    for row in sample.select("text", "label").mapInPandas(_fit, "weights binary").collect():
        network.weights = pickle.loads(row.weights)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of being good in ``score``; null
    texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return with_computed(docs, text, f"`{score}` double", lambda column: [pa.array(shared.value.score(column))])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every whole document, learnt from two of three folds of ``labels``.

    Returns doc_id, held_out (the fold not learnt from), score and predicted (1 from
    a score of 0.5 on).
    """
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    network = fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
