"""Hard negatives: vectors of another label that score almost as high as a positive.

For an anchor and one of its positives, only scores in a window below the positive's
are wanted. Anchors and vectors are dealt out to cells, so that each anchor meets
each vector in one cell and a cell's anchors fit in memory. A cell holds an index of
its anchors. Dimensions at the end of an anchor stay out of it as long as their norm,
times that of the same dimensions of the vectors, stays below the anchor's threshold:
no score can come from them alone. The scores of indexed dimensions are added up, and
pairs that can't reach the threshold with the norms of the rest are dropped.

Thresholds start high. Windows that aren't full are searched again down to their end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfs.llm.tables import stored
from tallyfs.llm.vector_search import _scores, whole_vectors
from tallyfs.session import scratch_path, ship_package

CELL_ANCHORS, BATCH_ROWS, BLOCK = 4096, 1024, 8
LOWEST = -(1 << 62)
FOUND = "anchor_id long, window_id long, vec_id long, score long"


class AnchorIndex:
    """A cell's anchors, the windows to be filled and the best scores found for them."""

    def __init__(self, rows: pa.Table, keep: int, scale: float):
        self.ids, self.labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        self.values, _ = whole_vectors(rows.column("vector"), scale)
        self.keep = keep
        windows = rows.column("windows").to_pylist()
        shape = (len(windows), max(map(len, windows)))
        self.window_ids, self.same = np.zeros(shape, np.int64), np.zeros(shape, bool)
        self.low, self.high = np.full(shape, -LOWEST), np.full(shape, LOWEST)
        for i, row in enumerate(windows):
            for j, w in enumerate(row):
                self.window_ids[i, j], self.low[i, j], self.high[i, j], self.same[i, j] = w["id"], w["low"], w["high"], w["same"]
        self.found = np.zeros((3, 0), np.int64)  # window, score, vector

    def search(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        """Take the scores of a batch of vectors into account."""
        width = max(self.values.shape[1], values.shape[1])
        own, other = _widened(self.values, width), _widened(values, width)
        needed = self.low.min(axis=1)
        own_tails, tails = _tail_norms(own), _tail_norms(other)
        covered = own_tails * tails.max(axis=0) < needed[:, None]
        indexed = np.where(covered.any(axis=1), covered.argmax(axis=1), covered.shape[1] - 1)
        scores = np.zeros((len(own), len(other)))
        for block in range(indexed.max(initial=0)):
            rows, part = indexed > block, slice(block * BLOCK, (block + 1) * BLOCK)
            scores[rows] += own[rows, part] @ other[:, part].T
        reach = scores + own_tails[np.arange(len(own)), indexed][:, None] * tails[:, indexed].T
        near = (reach >= needed[:, None]) & (indexed > 0)[:, None] & (self.ids[:, None] != ids)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return
        scores, near = _scores(own[rows], other[columns]), near[np.ix_(rows, columns)]
        same, hits = self.labels[rows][:, None] == labels[columns], [self.found]
        for w in range(self.low.shape[1]):
            inside = (scores >= self.low[rows, w][:, None]) & (scores <= self.high[rows, w][:, None])
            row, column = np.nonzero(near & inside & (same == self.same[rows, w][:, None]))
            hits.append(np.stack([rows[row] * self.low.shape[1] + w, scores[row, column], ids[columns[column]]]))
        self._rank(np.concatenate(hits, axis=1))

    def _rank(self, hits: np.ndarray) -> None:
        """Keep each window's best. A full window needs no lower scores than it has."""
        hits = hits[:, np.lexsort((hits[2], -hits[1], hits[0]))]
        place = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        full = place == self.keep - 1
        self.low.ravel()[hits[0, full]] = hits[1, full]
        self.found = hits[:, place < self.keep]

    def result(self) -> pa.RecordBatch:
        window, score, vec_id = self.found
        return pa.RecordBatch.from_pydict({"anchor_id": self.ids[window // self.low.shape[1]], "window_id": self.window_ids.ravel()[window],
                                           "vec_id": vec_id, "score": score})


def _widened(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def _tail_norms(values: np.ndarray) -> np.ndarray:
    """Norms of the dimensions from each block on, a little too large rather than too small."""
    blocks = -(-values.shape[1] // BLOCK)
    squares = np.add.reduceat(values ** 2, np.arange(blocks) * BLOCK, axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.pad(np.sqrt(tails) * (1 + 1e-9), ((0, 0), (0, 1)))


def _search(anchors: DataFrame, vectors: DataFrame, keep: int, scale: float) -> DataFrame:
    """The best ``keep`` vectors of every window: anchor_id, window_id, vec_id, score, rank.

    ``anchors`` has id, label, vector and windows, an array of (id, low, high, same): the
    range of scores, and whether the label must be that of the anchor or another.
    """
    spark = anchors.sparkSession
    groups = max(1, -(-anchors.count() // CELL_ANCHORS))
    columns = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // groups)
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    dealt = anchors.withColumn("row", place(groups)).withColumn("column", every(columns)).unionByName(
        vectors.withColumn("column", place(columns)).withColumn("row", every(groups)), allowMissingColumns=True)

    def run(batches):
        cell, waiting, index = None, [], None
        for batch in batches:
            cells = batch.column("row").to_numpy() * columns + batch.column("column").to_numpy()
            is_anchor = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            ends = np.flatnonzero((np.diff(cells) != 0) | np.diff(is_anchor)) + 1
            for a, b in zip([0, *ends], [*ends, batch.num_rows]):
                if cells[a] != cell:
                    if index:
                        yield index.result()
                    cell, waiting, index = cells[a], [], None
                if is_anchor[a]:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    index, waiting = AnchorIndex(pa.Table.from_batches(waiting), keep, scale), []
                for at in range(a, b if index else a, BATCH_ROWS):
                    part = batch.slice(at, min(BATCH_ROWS, b - at))
                    index.search(part.column("id").to_numpy(), part.column("label").to_numpy(),
                                 whole_vectors(part.column("vector"), scale)[0])
        if index:
            yield index.result()

    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.repartition("row", "column").sortWithinPartitions("row", "column", F.col("windows").isNull())
            .mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep))


def _fill(anchors: DataFrame, vectors: DataFrame, keep: int, scale: float, folder: str) -> DataFrame:
    """Fill the windows of ``anchors`` from ``first`` on, and those that aren't full then from ``low`` on."""
    bounded = lambda low: anchors.withColumn("windows", F.transform("windows", lambda w: F.struct(
        w["id"].alias("id"), w[low].alias("low"), w["high"].alias("high"), w["same"].alias("same"))))
    found = stored(_search(bounded("first"), vectors, keep, scale), f"{folder}/first")
    full = found.where(F.col("rank") == keep).groupBy("anchor_id").agg(F.collect_set("window_id").alias("full"))
    left = bounded("low").join(full.withColumnRenamed("anchor_id", "id"), "id", "left").withColumn(
        "windows", F.when(F.col("full").isNull(), F.col("windows")).otherwise(
            F.filter("windows", lambda w: ~F.array_contains("full", w["id"])))).drop("full").where(F.size("windows") > 0)
    left = stored(left, f"{folder}/left")
    more = stored(_search(left, vectors, keep, scale), f"{folder}/rest")
    done = left.select(F.col("id").alias("anchor_id"), F.explode("windows.id").alias("window_id"))
    return found.join(done, ["anchor_id", "window_id"], "left_anti").unionByName(more)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: float = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``.

    A score is the inner product with the anchor; components count as
    ``floor(scale * x)`` and scores must fit 56 bits. An anchor's positives are the other
    vectors of its label with the highest scores, and its negatives for a positive those
    of other labels with scores from ``percent`` of the positive's up to the positive's.
    Ties go to the smaller vec_id. All are returned if there are fewer.

    ``anchors`` has a column ``vec_id`` with ids of ``vectors``. Rows with a null id or
    label take no part, nor do vectors that are null, empty or hold null or non-finite
    components; shorter ones end in zeros. Of rows that share a vec_id, the one with the
    least label, and then the least vector, counts.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "hard-negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), f"{folder}/rows")
    chosen = stored(rows.join(anchors.select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi"), f"{folder}/anchors")

    # the first threshold for positives is half of the anchor's score with itself
    own = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) * (scale * scale / 2)
    start = F.struct(F.lit(0).cast("long").alias("id"), F.least(own, F.lit(2.0 ** 60)).cast("long").alias("first"),
                     F.lit(LOWEST).alias("low"), F.lit(-LOWEST).alias("high"), F.lit(True).alias("same"))
    near = stored(_fill(chosen.withColumn("windows", F.array(start)), rows, positives, scale, f"{folder}/positives")
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/near")

    # scores from 80 to 100 % of the positive's, at first from 95 %; none if it is negative
    bounds = near.where("positive_score >= 0").withColumn("high", F.col("positive_score")) \
        .withColumn("low", F.expr(f"(high * {percent} + 99) div 100")).withColumn("first", F.expr("high - (high - low) div 4"))
    window = F.struct(F.col("positive_id").alias("id"), "first", "low", "high", F.lit(False).alias("same"))
    windows = bounds.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = _fill(chosen.join(windows, "id"), rows, negatives, scale, f"{folder}/negatives")
    return found.join(near.withColumnRenamed("positive_id", "window_id"), ["anchor_id", "window_id"]).select(
        "anchor_id", F.col("window_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
