"""Token corpora as flat binary files that training jobs can memory-map.

A folder holds, for each part of the corpus in document order:

* ``tokens-NNNNN.bin``: the token ids of all its documents, one after the other,
  as unsigned little-endian integers of 2 bytes (vocabularies up to 65,536) or 4;
* ``offsets-NNNNN.bin``: where each document starts in that file, and the end, as
  unsigned 64-bit token positions;
* ``docs-NNNNN.bin``: the signed 64-bit document ids.

``parts`` is a small Parquet table with the files' names and counts. A part's base
position in the corpus is the prefix sum of the counts before it.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfs.llm.piece_encoder import PieceEncoder, spell
from tallyfs.llm.words import text_slices
from tallyfs.session import scratch_path, ship_package
from tallyfs.sources.storage import AtomicWriter, is_local_uri, read_range, to_local
from tallyfs.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
NO_ID = np.iinfo(np.int64).min
READ_TOKENS = 2 << 20
PARTS = "part int, docs long, tokens long, width int, tokens_file string, offsets_file string, docs_file string"


@lru_cache(maxsize=4)
def load_encoder(definition: str) -> PieceEncoder:
    """An encoder from the JSON definition of a byte-level tokenizer for lower-case
    words, made once a process.
    Strings of special tokens in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # words are spelled in lower case, without the space before them
    return PieceEncoder(tokenizer, lambda word: spell(word.strip().lower().encode()))


def _encoded(columns, encoder: PieceEncoder, end_id: int):
    """(document ids, tokens with the end id, token counts) of slices of the texts."""
    for ids, texts in columns:
        for a, b in text_slices(texts):
            tokens, first = encoder.encode(texts.slice(a, b - a))
            yield ids[a:b], np.insert(tokens, first[1:], end_id), np.diff(first) + 1


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts into the files of ``folder``; returns its parts.

    Documents are stored in ascending order of id; rows that share an id lie
    next to each other, in order of a hash of their texts. Each document ends
    with ``end_id``, so a null or empty text is that one token. A null id comes
    first and is stored as the smallest 64-bit integer. Files appear under their
    names when complete, so a repeated task replaces its own file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    schema = to_arrow_schema(StructType.fromDDL(PARTS))

    def write(batches):
        encoder = load_encoder(shared.value)
        width = 2 if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        names = [f"{kind}-{part:05d}.bin" for kind in ("tokens", "offsets", "docs")]
        files = [AtomicWriter(f"{folder}/{name}") for name in names]
        try:
            files[1].write(np.zeros(1, "<u8").tobytes())
            count = total = 0
            columns = ((b.column("id").fill_null(int(NO_ID)).to_numpy(), b.column("text")) for b in batches)
            for ids, tokens, sizes in _encoded(columns, encoder, end_id):
                files[0].write(tokens.astype(f"<u{width}").tobytes())
                files[1].write((total + np.cumsum(sizes)).astype("<u8").tobytes())
                files[2].write(ids.astype("<i8").tobytes())
                count, total = count + len(ids), total + len(tokens)
        except BaseException:
            for file in files:
                file.abort()
            raise
        if not count:
            for file in files:
                file.abort()
            return
        for file in files:
            file.commit()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (part, count, total, width, *names)))], schema=schema)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie"))
    ordered.mapInArrow(write, PARTS).write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def _map(uri: str, kind: str, start: int, count: int) -> np.ndarray:
    """``count`` integers of a file from ``start`` on: mapped where the storage
    is mounted, else read."""
    size = np.dtype(kind).itemsize
    if is_local_uri(uri):
        return np.memmap(to_local(uri), kind, "r", start * size, (count,))
    return np.frombuffer(read_range(uri, start * size, count * size), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    Returns doc_id, start (tokens of all documents before it), n_tokens and
    tokens (the ids as little-endian unsigned 32-bit integers).
    """
    ship_package(spark)
    parts = spark.read.parquet(f"{folder}/parts").toPandas().sort_values("part")  # one row a file
    parts["base"] = parts.tokens.cumsum() - parts.tokens

    def read(frames):
        for row in (row for frame in frames for row in frame.itertuples()):
            bounds = _map(f"{folder}/{row.offsets_file}", "<u8", 0, row.docs + 1).astype(np.int64)
            at = 0
            while at < row.docs:
                to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + READ_TOKENS, "right")) - 1)
                tokens = _map(f"{folder}/{row.tokens_file}", f"<u{row.width}", bounds[at], bounds[to] - bounds[at])
                ids = _map(f"{folder}/{row.docs_file}", "<i8", at, to - at)
                raw = tokens.astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(ids, "Int64").copy(), "start": row.base + bounds[at:to],
                    "n_tokens": np.diff(bounds[at:to + 1]),
                    "tokens": [raw[a:b] for a, b in zip(4 * (bounds[at:to] - bounds[at]),
                                                        4 * (bounds[at + 1:to + 1] - bounds[at]))],
                }).assign(doc_id=lambda d: d.doc_id.mask(d.doc_id == NO_ID))
                at = to

    schema = "doc_id long, start long, n_tokens long, tokens binary"
    if parts.empty:
        return spark.createDataFrame([], schema)
    listed = spark.createDataFrame(parts).repartition(len(parts), "part")
    return listed.mapInPandas(read, schema)


def token_corpus(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Tokenize every whole document into token files and read them back.

    Returns doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers). The files go to ``folder``, by default a new one
    on the shared storage.
    """
    folder = folder or scratch_path(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    write_token_files(docs, definition, folder, end_id=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
