import random

import numpy as np
import pyarrow as pa

from tallyfs.llm import quality, toxicity
from tallyfs.llm.labelled import LONGEST, labelled_sample

# made-up texts: a few invented rude words mark the toxic ones, symbols the bad ones
RUDE = ["grumblefoot", "snotwort", "grumblehead"]


def rows(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abdeilmnorst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 200))]
        rude, bad = i % 5 == 0, i % 7 == 0
        if rude:
            words[rng.randrange(len(words))] = rng.choice(RUDE)
        out.append((i, " ".join(w + "%$#" * bad for w in words), int(rude), int(not bad)))
    return out


def fitted(spark, module, label):
    data = rows(600, 1) + [(None, "no id", 1, 1), (9001, None, 1, 1), (9002, "", None, None)]
    df = spark.createDataFrame(data, "doc_id long, text string, toxic int, quality int")
    fit = module.fit_toxicity if module is toxicity else module.fit_quality
    return fit(df.select("doc_id", "text"), df.select("doc_id", label))


def test_toxicity_on_texts_not_seen(spark):
    model = fitted(spark, toxicity, "toxic")
    assert len(model) < 20_000
    test = rows(300, 2) + [(1000, "calm words " * 20_000 + RUDE[0], 1, 1), (1001, None, 0, 1), (1002, "", 0, 1)]
    df = spark.createDataFrame(test, "doc_id long, text string, toxic int, score int").repartition(3)
    got = toxicity.score_toxicity(df, model).collect()
    assert len(got) == len(test) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in got]) > 0.97


def test_quality_on_texts_not_seen(spark):
    network = fitted(spark, quality, "quality")
    test = rows(300, 2) + [(1001, None, 0, 1), (1002, "", 0, 1), (1003, "fine words " * 30_000, 0, 1)]
    df = spark.createDataFrame(test, "doc_id long, text string, toxic int, quality int").repartition(3)
    got = quality.score_quality(df, network).collect()
    assert len(got) == len(test) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in got if r.text]) > 0.97


def test_long_texts_are_learnt_from_by_stretches_of_all_parts(spark):
    long = "".join(f"{i:07d} " for i in range(100_000))
    docs = spark.createDataFrame([(3, long), (2, "short é"), (1, None), (4, "x" * LONGEST)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 5)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 10)
    got = {r.doc_id: r.text for r in sample.collect()}
    assert sample.rdd.getNumPartitions() == 1 and list(got) == [2, 3, 4]
    assert got[2] == "short é" and got[4] == "x" * LONGEST
    assert len(got[3]) < LONGEST + 100 and got[3].startswith(long[:4000]) and got[3].endswith(long[-4000:])
    assert len({w[:4] for w in got[3].split() if len(w) == 7}) >= 16


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).first().score == 0.5
    assert 0 <= quality.score_quality(docs, quality.fit_quality(docs, none)).first().score <= 1


def test_chunks_cover_every_window():
    texts = ["", "abc", "x" * quality.CHUNK, "".join(chr(97 + i % 26) for i in range(1000))]
    chunks, first = quality.cut_chunks(pa.array(texts))
    for i, text in enumerate(texts):
        windows = {bytes(c[k:k + quality.WIDTH]) for c in chunks[first[i]:first[i + 1]] for k in range(quality.CHUNK)}
        assert {text[k:k + quality.WIDTH].encode() for k in range(len(text) - quality.WIDTH + 1)} <= windows


def test_gradients_match_small_changes():
    network = quality.ByteNetwork()
    labels = np.array([1, 0, 1], np.float32)
    chunks, first = quality.cut_chunks(pa.array(["some text", "z%z%" * 100, "other words here"]))

    def loss():
        p = network.combine(network.pool(chunks)[0].astype(np.float64), first)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = network.gradients(chunks, first, labels)
    for name, weights in network.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weights.shape)
        before, step = weights[at], 1e-3
        weights[at] = before + step
        high = loss()
        weights[at] = before - step
        low = loss()
        weights[at] = before
        assert abs((high - low) / (2 * step) - found[name][at]) < 0.05 * abs(found[name][at]) + 1e-4
