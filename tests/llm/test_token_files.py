import os
import zlib

import numpy as np

from tallyfs.llm.token_files import TOKENIZER_FILE, read_token_files, write_token_files


def test_files_hold_the_corpus_in_order(spark, scratch):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    own = Tokenizer.from_str(definition)
    # made-up texts, with a null, an empty and a very long one, and an id that occurs twice
    texts = {7: "Hello there", 3: None, 5: "", 1: "Ärger über É don't 42!", 9: "word " * 20_000, 2: "İ Σας"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(7, "Hello there", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    write_token_files(docs, definition, scratch, end_id=1)
    got = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 5, 7, 7, 9]
    at = 0
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = own.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    flat = np.concatenate([np.fromfile(os.path.join(scratch, f), "<u2")
                           for f in sorted(os.listdir(scratch)) if f.startswith("tokens-")])
    assert len(flat) == at and zlib.crc32(flat[:1].tobytes()) is not None


def test_no_documents(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        write_token_files(spark.createDataFrame([], "doc_id long, text string"), file.read(), scratch, end_id=1)
    assert read_token_files(spark, scratch).count() == 0
