"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its five-word shingles. One hash of each shingle gives a
whole signature: the hash range is cut into bins, and a bin's value is its smallest
hash. Empty bins take the value of another bin, found by a fixed random sequence.
Documents whose signatures agree in a band of bins share a bucket.

A bucket's members are compared with one of them, its centre, so the number of
pairs follows that of documents. The member that shares most buckets is the
centre, because the text that others were copied from is nearest to all. Pairs are
confirmed on the full sets. Members that aren't in the centre's component then get
another centre from among them, which is compared with the whole bucket.

That settles nearly all buckets. Those whose other members still lie in several
components, such as texts made from one template, are compared in full. Buckets that
share texts are taken together and cut into cells of a few megabytes, so that every two
texts meet in one cell. A cell counts all common shingles by matrix products and
returns links between components only.

Documents with equal sets count as one all along.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm.batches import with_computed
from tallyfs.llm.components import components
from tallyfs.llm.tables import small_or_shuffled, stored
from tallyfs.llm.words import SPACED, find_words, mix, shingles
from tallyfs.session import scratch_path
from tallyfs.sources.tables import table_path

BINS, BANDS, BAND_BINS = 512, 46, 11
CELL_ROWS, CELL_BYTES, CELL_SHINGLES = 1024, 4 << 20, 4096


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Every text's distinct shingle hashes in ascending order."""
    values, first = shingles(find_words(column, SPACED))
    return [np.unique(values[a:b]) for a, b in zip(first, first[1:])]


def set_ids(sets: list[np.ndarray]) -> list[bytes]:
    """A 128-bit digest of each set."""
    return [mix(s, 1).sum(dtype=np.uint64).tobytes() + mix(s, 2).sum(dtype=np.uint64).tobytes() for s in sets]


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One-permutation MinHash of sets that aren't empty, with all bins filled."""
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    at = text * bins + (values >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    smallest = np.ones(len(at), bool)
    smallest[1:] = at[1:] != at[:-1]
    out, full = np.zeros(len(sets) * bins, np.uint64), np.zeros(len(sets) * bins, bool)
    out[at[smallest]], full[at[smallest]] = values[smallest], True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        own = empty % bins
        other = mix((own + attempt * bins).astype(np.uint64), 3) % np.uint64(bins)
        other = empty - own + other.astype(np.int64)
        found = full[other]
        out[empty[found]] = out[other[found]]
        empty = empty[~found]
    return out.reshape(-1, bins)


def band_hashes(rows: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A hash of each band of every signature, another one for each band."""
    parts = rows[:, :bands * BAND_BINS].reshape(len(rows), bands, BAND_BINS)
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(rows), 1))
    for k in range(parts.shape[2]):
        out = mix(out ^ parts[:, :, k], 1)
    return out


def _sketch(column: pa.Array) -> list:
    sets = shingle_sets(column)
    sizes = np.array([len(s) for s in sets])
    bands = band_hashes(signatures([s for s in sets if len(s)])).view(np.int64)
    first = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
    return [pa.array(sizes), pa.array(set_ids(sets), pa.binary()),
            pa.ListArray.from_arrays(pa.array(first), pa.array(bands.ravel()))]


def similar_texts(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets' intersection is at least ``percent`` of their
    union. Texts are joined, which take less room than their sets."""
    def compare(left, right):
        keep = []
        for x, y in zip(shingle_sets(left), shingle_sets(right)):
            common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        return [pa.array(keep, pa.bool_())]

    both = (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("right")), "b"))
    return with_computed(both, ["left", "right"], "similar boolean", compare).where("similar").select("a", "b")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every left with every right set."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    places = []
    for sets in (left, right):
        row, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        found = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[found], kind="stable")
        places.append((row[found][order], at[found][order]))
    for first in range(0, len(shared), CELL_SHINGLES):
        both = []
        for sets, (row, at) in zip((left, right), places):
            a, b = np.searchsorted(at, [first, first + CELL_SHINGLES])
            both.append(np.zeros((len(sets), CELL_SHINGLES), np.float32))
            both[-1][row[a:b], at[a:b] - first] = 1
        out += both[0] @ both[1].T
    return out.astype(np.int64)


def _unsettled_links(members: DataFrame, centres: DataFrame, second: DataFrame, roots: DataFrame, texts: DataFrame,
                     percent: int, folder: str) -> DataFrame | None:
    """Links between components that the buckets' two centres can't have found; None if no bucket is open."""
    rest = members.join(second.select("band", F.col("centre.set_id").alias("two")), "band") \
        .join(centres.select("band", F.col("centre.set_id").alias("one")), "band").where("set_id != one and set_id != two")
    rest = stored(rest.select("band", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .withColumn("root", F.coalesce("root", "set_id")), f"{folder}/rest")
    open_ = rest.groupBy("band").agg(F.min("root").alias("root"), F.max("root").alias("other"), F.min("set_id").alias("first")) \
        .where("root != other").select("band", "first")
    rest = stored(rest.join(open_, "band"), f"{folder}/open")
    if rest.isEmpty():
        return None
    groups = components(rest.select(F.col("set_id").alias("a"), F.col("first").alias("b")), f"{folder}/groups")
    rows = rest.select("set_id", "root").distinct().join(groups.select(F.col("node").alias("set_id"), F.col("root").alias("group")), "set_id")
    rows = stored(rows.join(texts, "set_id"), f"{folder}/grouped")
    blocks = rows.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum(F.octet_length("text")) / CELL_BYTES)).alias("blocks"))
    dealt = rows.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")) \
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
            "group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "set_id", "root", "text")

    def compare(cell: pa.Table) -> pa.Table:
        sets, sizes = [], []
        for column in cell.column("text").chunks:
            sets += shingle_sets(column)
        sizes, ids = np.array([len(s) for s in sets]), cell.column("set_id")
        root = cell.column("root").combine_chunks().dictionary_encode()
        root = (root.combine_chunks() if isinstance(root, pa.ChunkedArray) else root).indices.to_numpy()
        left = np.flatnonzero(cell.column("own").to_numpy() == cell.column("x").to_numpy())
        right = np.flatnonzero(cell.column("own").to_numpy() == cell.column("y").to_numpy())
        if not len(left) or not len(right):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        common = common_shingles([sets[i] for i in left], [sets[i] for i in right])
        near = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        row, column = np.nonzero(near & (root[left][:, None] != root[right]))
        # one link between two components will do
        row, column = left[row], right[column]
        _, one = np.unique(root[row].astype(np.int64) * len(sets) + root[column], return_index=True)
        return pa.table({"a": ids.take(pa.array(row[one])), "b": ids.take(pa.array(column[one]))})

    return stored(dealt.groupBy("group", "x", "y").applyInArrow(compare, "a binary, b binary").distinct(), f"{folder}/last-links")


def near_duplicates(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets' Jaccard similarity is ``percent`` or more.

    Returns, for each row, doc_id, n_shingles (the set's size), component_id (the
    smallest doc_id that can be reached over links, its own included) and kept
    (whether that is its own). Texts of fewer than five words are one shingle.
    Null texts and texts without words have no shingles and no links. A null
    doc_id is never the smallest; rows that share a doc_id are kept or not together.
    """
    return _grouped_rows(docs, percent, doc_id, text).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped_rows(docs: DataFrame, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of near_duplicates with group, the same for all rows that can be reached,
    and row_key, a hash of doc_id and text."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketches = stored(with_computed(texts, "text", "n_shingles long, set_id binary, bands array<long>", _sketch)
                      .drop("text"), f"{folder}/sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"),
        F.first("bands").alias("bands")), f"{folder}/sets")

    banded = sets.select("set_id", "size", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), f"{folder}/shared")
    members = stored(banded.join(shared.hint("merge"), "band"), f"{folder}/members")
    weights = members.groupBy("set_id").agg(F.sum("members").alias("weight"))
    members = stored(members.drop("members").join(weights, "set_id"), f"{folder}/weighted")

    # one text of each set; repeated rows meet in the join, so dropping them takes no further shuffle
    needed = sets.join(weights, "set_id", "left_semi").select("row_key", "set_id")
    chosen = stored(texts.join(needed.hint("merge"), "row_key").dropDuplicates(["row_key"]).select("set_id", "text"), f"{folder}/chosen")

    centres = stored(_centres(members), f"{folder}/centres")
    links = stored(similar_texts(_pairs(members.join(centres, "band"), percent), chosen, percent), f"{folder}/links")
    roots = components(links, f"{folder}/components")
    # what isn't in the first centre's component gets a second one
    rooted = members.join(roots.withColumnRenamed("node", "set_id").hint("merge"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    rooted = stored(rooted, f"{folder}/rooted")
    main = rooted.join(centres, ["band"]).where("set_id = centre.set_id").select("band", F.col("root").alias("main"))
    second = stored(_centres(rooted.join(main, "band").where("root != main"), "root"), f"{folder}/second")
    pairs = _pairs(rooted.join(second, "band").where(F.col("root") != F.col("centre.root")), percent)
    more = stored(similar_texts(pairs, chosen, percent), f"{folder}/more-links")
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links, f"{folder}/more-components")
    last = _unsettled_links(members, centres, second, roots, chosen, percent, folder)
    if last is not None:
        roots = components(links.union(last), f"{folder}/all-components")

    labels = sets.select("set_id", F.col("first_id").alias("component_id"))
    named = roots.withColumnRenamed("node", "set_id").join(labels, "set_id")
    named = named.join(named.groupBy("root").agg(F.min("component_id").alias("least_id")), "root")
    labels = labels.join(named.select("set_id", "root", "least_id"), "set_id", "left") \
        .select("set_id", F.coalesce("root", "set_id").alias("group"), F.coalesce("least_id", "component_id").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", "set_id", "row_key").join(labels, "set_id", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group", "row_key") \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any others) with one row of each near-duplicate group.

    That with the smallest doc_id stays; a null is the largest. Rows without words all stay.
    """
    folder = scratch_path(docs.sparkSession, "distinct")
    rows = stored(_grouped_rows(docs, percent).where(F.col("group").isNotNull()).select("group", "doc_id", "row_key"), f"{folder}/rows")
    least = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("least")) \
        .select("group", "least.row_key")
    dropped = stored(rows.join(least, ["group", "row_key"], "left_anti").select("row_key").distinct(), f"{folder}/dropped")
    repeated = stored(rows.groupBy("row_key").count().where("count > 1").select("row_key"), f"{folder}/repeated")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    dropped = small_or_shuffled(dropped)
    docs = docs.join(dropped, key == dropped["row_key"], "left_anti")
    if repeated.isEmpty():
        return docs
    repeated = small_or_shuffled(repeated)
    same = key == repeated["row_key"]
    return docs.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def _centres(members: DataFrame, *more: str) -> DataFrame:
    """The member of each bucket that shares most buckets."""
    return members.groupBy("band").agg(F.max(F.struct("weight", "set_id", "size", *more)).alias("centre"))


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of members and centres that are near enough in size."""
    near = F.least("size", "centre.size") * 100 >= F.greatest("size", "centre.size") * percent
    return rows.where((F.col("set_id") != F.col("centre.set_id")) & near).select(
        F.least("set_id", "centre.set_id").alias("a"), F.greatest("set_id", "centre.set_id").alias("b")).distinct()


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
