"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are learnt from by this many stretches, which together have this many characters.
LONGEST, STRETCHES = 65_536, 16


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def spread_stretches(text: Column) -> Column:
    """A text of at most LONGEST characters as it is; of a longer one, equal stretches from its start to its end."""
    size = LONGEST // STRETCHES
    step = (F.length(text) - size) / (STRETCHES - 1)
    parts = [F.substring(text, F.floor(step * i).cast("int") + 1, F.lit(size)) for i in range(STRETCHES)]
    return F.when(F.length(text) > LONGEST, F.concat_ws(" ", *parts)).otherwise(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, in one sorted partition.

    The sample is taken from ``labels`` (doc_id and ``label``), in order of a hash
    of the id, so it doesn't depend on the order or the number of documents. Rows
    without id, label or text aren't used. Very long texts are given by stretches
    spread over them, which bounds the sample's size.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # sorted inside its partition: a global sort would send texts to the driver to find its ranges
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", spread_stretches(F.col("text")).alias("text"), "label").repartition(1).sortWithinPartitions("doc_id", "text")
