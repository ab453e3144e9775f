"""Exact nearest vectors by inner product, with distributed histograms.

Every query is scored against every vector. To find a query's k-th highest score,
tasks count scores in bins; the counts are added up and the bin that holds the k-th
is cut into bins again, until it holds one score. Then only scores that reach it
are kept, and ties go to the smaller id.

Queries are taken in blocks of a fixed size, so a task holds one block and one batch
of vectors. All sums are exact integers.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfs.llm.tables import stored
from tallyfs.session import scratch_path, ship_package
from tallyfs.sources.tables import table_path

BLOCK_ROWS = 2048
BATCH_ROWS = 2048
BINS = 1024
EXACT = 1 << 53


def whole_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as integers, ``floor(scale * x)``, and which of them take part: those
    that aren't null or empty and hold finite numbers only. Shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    row = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    valid = np.isfinite(out).all(axis=1) & (sizes > 0)
    return np.floor(np.where(valid[:, None], out, 0) * scale), valid


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products; products of doubles are exact as long as all sums stay below 2^53."""
    n = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :n], vectors[:, :n]
    if n * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _blocks(queries: DataFrame, scale: int, folder: str) -> DataFrame:
    """Query blocks of about BLOCK_ROWS rows as (block, data), a few megabytes each."""
    def pack(batches):
        if batches := list(batches):
            part = pa.Table.from_batches(batches)
            values, valid = whole_vectors(part.column("vector"), scale)
            file = io.BytesIO()
            np.savez(file, ids=part.column("id").to_numpy()[valid].astype(np.int64), values=values[valid])
            yield pa.RecordBatch.from_pydict({"data": pa.array([file.getvalue()], pa.binary())})

    rows = stored(queries.select("id", "vector").distinct(), f"{folder}/queries")
    # rows are dealt out evenly, so a partition is a block however many files they come from
    packed = rows.repartition(max(1, -(-rows.count() // BLOCK_ROWS))).mapInArrow(pack, "data binary")
    return stored(stored(packed, f"{folder}/packed").withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query.

    Both tables have ``vec_id`` and ``vector``; components count as
    ``floor(scale * x)``. A query isn't compared with vectors of its own id. Ties go
    to the smaller vec_id. Rows without id, and vectors that are null, empty or hold
    null or non-finite components, take no part. Vectors of different lengths are
    compared as if the shorter ended in zeros. Repeated rows count once.

    Returns query_id, rank (from 1), vec_id and score; all vectors if fewer than ``k``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "nearest")
    named = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    blocks = _blocks(named(queries), scale, folder)
    # every pass counts candidates, so repeated rows are dropped before the first
    candidates, found = stored(named(vectors).distinct(), f"{folder}/candidates"), None
    for block in [r.block for r in blocks.select("block").collect()]:  # a number for each 2048 queries
        data = np.load(io.BytesIO(blocks.where(F.col("block") == block).first().data))
        if len(data["ids"]):
            best = stored(_search(candidates, data["ids"], data["values"], k, scale), f"{folder}/best-{block}")
            found = best if found is None else found.union(best)
    return found if found is not None else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def _each_batch(batches, shared, scale: int):
    """(ids, scores) of vector batches; -1 marks pairs that don't count."""
    ids, values = shared.value[:2]
    for batch in batches:
        for a in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(a, BATCH_ROWS)
            vectors, valid = whole_vectors(part.column("vector"), scale)
            own = part.column("id").to_numpy()[valid]
            yield own, _scores(values, vectors[valid]), ids[:, None] != own


def _search(candidates: DataFrame, ids: np.ndarray, values: np.ndarray, k: int, scale: int) -> DataFrame:
    spark = candidates.sparkSession
    limits = candidates.sparkSession.sparkContext.broadcast((ids, values))

    def ranges(batches):
        for _, scores, counts in _each_batch(batches, limits, scale):
            if scores.size:
                yield pa.RecordBatch.from_pydict({"low": [int(scores.min())], "high": [int(scores.max())]})

    ends = candidates.mapInArrow(ranges, "low long, high long").agg(F.min("low"), F.max("high")).first()
    # each query's k-th score lies in [low, low + width)
    low, width = np.full(len(ids), ends[0] or 0, np.int64), (ends[1] or 0) - (ends[0] or 0) + 1
    above = np.zeros(len(ids), np.int64)
    while width > 1:
        step = -(-width // BINS)
        shared = spark.sparkContext.broadcast((ids, values, low))

        def count(batches, step=step, width=width, shared=shared):
            low = shared.value[2][:, None]
            total = np.zeros((len(low), BINS), np.int64)
            for _, scores, counts in _each_batch(batches, shared, scale):
                row, at = np.nonzero(counts & (scores >= low) & (scores < low + width))
                cell = row * BINS + (scores[row, at] - low[row, 0]) // step
                total += np.bincount(cell, minlength=total.size).reshape(total.shape)
            row, bin_ = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"query": row, "bin": bin_, "n": total[row, bin_]})

        order = Window.partitionBy("query").orderBy(F.desc("bin"))
        # only one row for each query of the block comes back
        wanted = spark.createDataFrame([(int(q), int(k - a)) for q, a in enumerate(above)], "query long, need long")
        rows = (candidates.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
                .withColumn("upto", F.sum("n").over(order)).join(F.broadcast(wanted), "query")
                .withColumn("reached", F.col("upto") >= F.col("need"))
                .groupBy("query").agg(F.max(F.when(F.col("reached"), F.struct("bin", (F.col("upto") - F.col("n")).alias("over")))).alias("at"),
                                      F.min("bin").alias("lowest"), F.sum("n").alias("all")).collect())
        chosen = np.zeros(len(ids), np.int64)
        for r in rows:
            # a query with fewer than k scores keeps them all
            chosen[r.query] = r["at"].bin if r["at"] else 0
            above[r.query] += r["at"].over if r["at"] else 0
        low, width = low + chosen * step, step
    final = spark.sparkContext.broadcast((ids, values, low))

    def keep(batches):
        kth = final.value[2][:, None]
        for own, scores, counts in _each_batch(batches, final, scale):
            row, at = np.nonzero(counts & (scores >= kth))
            score, near = scores[row, at], own[at]
            # of a batch's ties no more than k can be needed
            order = np.lexsort((near, -score, row))
            row, score, near = row[order], score[order], near[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            few = place < k
            yield pa.RecordBatch.from_pydict({"query": row[few], "vec_id": near[few], "score": score[few]})

    names = spark.createDataFrame([(i, int(q)) for i, q in enumerate(ids)], "query long, query_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (candidates.mapInArrow(keep, "query long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
