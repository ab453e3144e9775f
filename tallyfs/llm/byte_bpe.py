"""Byte-level BPE: texts to token ids with byte and character offsets, and back.

The vocabulary is a rank file: one base64 token and its rank a line. Byte-level
tokenizers spell each byte as a printable character, so that any text, and any
part of a character, is a string of known symbols. Encoding maps bytes to these
characters, decoding maps them back.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm.batches import with_computed
from tallyfs.llm.piece_encoder import PieceEncoder, byte_characters, spell
from tallyfs.llm.words import take_ranges
from tallyfs.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what is left when its bytes
    are merged in order of rank, lower ranks than its own only."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, ranks[token]) for a, b in zip(parts, parts[1:])]
        at = joined.index(min(joined))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def vocabulary(data: bytes) -> dict[str, int]:
    """The tokens of a rank file, spelled in characters, with their ids."""
    return {spell(token): rank for token, rank in read_ranks(data).items()}


@lru_cache(maxsize=4)
def build_encoder(data: bytes) -> PieceEncoder:
    """An encoder with the vocabulary of a rank file, made once a process."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks = read_ranks(data)
    merges = [tuple(map(spell, halves(token, ranks))) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary(data), merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return PieceEncoder(tokenizer, lambda word: spell(word.encode()))


@lru_cache(maxsize=4)
def token_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of id, and where each id's start."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    known = vocabulary(data)
    tokens = [b""] * (max(known.values()) + 1)
    for spelled, i in known.items():
        tokens[i] = bytes(byte_of[c] for c in spelled)
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def _encode(data: bytes, offsets: bool, column: pa.Array) -> list:
    ids, first = build_encoder(data).encode(column)
    out = [_lists(ids, first)]
    if offsets:
        table, starts = token_bytes(data)
        sizes = (starts[1:] - starts[:-1])[ids]
        at = np.concatenate([[0], np.cumsum(sizes)])
        # a byte that continues a character isn't counted
        chars = np.concatenate([[0], np.cumsum((take_ranges(table, starts[ids], sizes) & 0xC0) != 0x80)])
        inside = np.repeat(first[:-1], np.diff(first))
        out += [_lists(at[:-1] - at[inside], first), _lists(chars[at[:-1]] - chars[at[inside]], first)]
    return out


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids",
                 offsets: bool = False) -> DataFrame:
    """``df`` with the token ids of each whole text in the array column ``ids``.

    With ``offsets``, the arrays ``byte_starts`` and ``char_starts`` tell where
    each token starts in the text's UTF-8 bytes and characters; a token that
    starts inside a character has the position after that character's start.
    No special tokens are added or recognised. Null and empty texts have no ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = f"`{ids}` array<int>" + ", byte_starts array<int>, char_starts array<int>" * offsets
    return with_computed(df, text, schema, lambda column: _encode(shared.value, offsets, column))


def _decode(data: bytes, lists: pa.Array) -> list:
    lists = pc.fill_null(lists, pa.scalar([], lists.type))
    table, starts = token_bytes(data)
    first = lists.offsets.to_numpy()
    ids = lists.values.to_numpy(zero_copy_only=False)[first[0]:first[-1]]
    sizes = (starts[1:] - starts[:-1])[ids]
    at = np.concatenate([[0], np.cumsum(sizes)])[first - first[0]]
    raw = take_ranges(table, starts[ids], sizes)
    return [pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lists), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw)])]


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids stand for in ``decoded``.

    Ids that start or end inside a character give the bytes of that part.
    ``readable`` turns them into text. Null and empty lists give no bytes.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    return with_computed(df, ids, f"`{decoded}` binary", lambda lists: _decode(shared.value, lists))


def readable(decoded: str) -> Column:
    """A column of decoded bytes as text, with U+FFFD where a character was split."""
    return F.make_valid_utf8(F.col(decoded).cast("string"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every whole document, decode its ids, and digest both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space)
    and decoded_sha256 (of the decoded bytes), one row for each row of
    ``documents``. Null texts count as empty.
    """
    ranks = load_ranks()
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return digest_tokens(decode_ids(encode_texts(docs, ranks).drop("text"), ranks))


def digest_tokens(df: DataFrame) -> DataFrame:
    """Token counts and digests of the columns ``ids`` and ``decoded``."""
    return df.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                     F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                     F.sha2("decoded", 256).alias("decoded_sha256"))


def load_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file of ``folder``, by default of the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
