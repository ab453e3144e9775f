import hashlib

import pytest

from tallyfs.llm import byte_bpe

# made-up texts: empty, null, very long, odd white space, several scripts
TEXTS = [None, "", "It's  a test.\n\n", "naïve café 12 345", "日本語のテキスト 😀😀", "\t\x1c x y 　", " ",
         "<|endoftext|> stays text", "ab " * 40_000, "z" * 30_000, "naïve café 12 345", "é ́x \x00\x01"]


@pytest.fixture(scope="module")
def library():
    import tiktoken
    ranks = byte_bpe.load_ranks()
    return ranks, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN,
                                    mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def test_same_ids_as_tiktoken_and_exact_round_trip(spark, library):
    ranks, own = library
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_texts(docs, ranks, offsets=True)
    assert encoded.columns == ["doc_id", "text", "ids", "byte_starts", "char_starts"]
    got = byte_bpe.decode_ids(encoded, ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        assert r.ids == own.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        at, starts = 0, []
        for i in r.ids:
            starts.append(at)
            at += len(own.decode_single_token_bytes(i))
        assert r.byte_starts == starts
        if text.isascii():
            assert r.char_starts == starts
    digests = {r.doc_id: r for r in byte_bpe.digest_tokens(byte_bpe.decode_ids(encoded, ranks)).collect()}
    assert digests[0].n_tokens == 0
    assert digests[0].ids_sha256 == digests[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    ids = own.encode_ordinary(TEXTS[3])
    assert digests[3].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_split_characters(spark, library):
    ranks, own = library
    ids = own.encode_ordinary("a\U0001F9FF")
    df = spark.createDataFrame([(ids[:2],), (None,), ([],)], "ids array<int>")
    got = [r.t for r in byte_bpe.decode_ids(df, ranks).select(byte_bpe.readable("decoded").alias("t")).collect()]
    assert got[0].startswith("a") and got[0].endswith("�") and got[1:] == ["", ""]


def test_no_rows(spark, library):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs, library[0]), library[0]).count() == 0
