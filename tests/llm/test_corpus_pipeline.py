import hashlib
import random

from pyspark.sql import Row

import corpus_pipeline


def test_all_documents_stay_when_none_has_a_label(spark, scratch):
    docs = spark.createDataFrame([(i, f"some text {i} " * i) for i in range(20)], "doc_id long, text string")
    for name, rows in (("none", []), ("others", [(900, 1), (901, 0)])):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good(spark, docs, f"{scratch}/{name}").count() == 20


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_stages_drop_rows_and_not_ids(spark, scratch):
    a, b, unique = (words(random.Random(i), 80) for i in range(3))
    # made-up rows: a repeated id, a missing one and a row that occurs twice; column names clash with inner ones
    rows = [(1, a), (2, a), (2, b), (None, a), (5, unique), (5, unique), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "x", 0, 1.5) for i, t in rows],
                                 "doc_id long, text string, cut_starts string, row_key int, quality_score double").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        str(Row(doc_id=i, text=t)) for i, t in [(1, a), (2, b), (5, unique), (6, None), (7, "")])

    spark.createDataFrame([("i", a[:200])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "5", "6", "7"]

    shared = words(random.Random(9), 60)
    docs = docs.where("doc_id > 5").union(spark.createDataFrame(
        [(i, f"{words(random.Random(i), 9)} {shared} end", "y", i, 2.5) for i in (10, 11)], docs.schema))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, scratch)
    assert cut.columns == [*docs.columns, "n_chars"] and {(r.cut_starts, r.quality_score) for r in cut.collect()} == {("x", 1.5), ("y", 2.5)}
    assert sorted(r.n_chars > 200 for r in cut.where("doc_id > 9").collect()) == [False, True]


def test_all_stages(spark, scratch):
    good = [words(random.Random(i), 70) for i in range(60)]
    bad = [" ".join("#%& *** buy!!! $$$".split() * 20) + f" {i}" for i in range(30)]
    docs = [*enumerate(good + bad + [good[0] + " more", good[1]])]
    spark.createDataFrame([(i, t, len(t)) for i, t in docs], "doc_id long, text string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("i", good[7][:150])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == set(range(60)) - {7}
    assert all(r.text_sha256 == hashlib.sha256(good[i].encode()).hexdigest() and r.n_tokens == len(r.ids) for i, r in got.items())


def test_tokens_take_one_python_worker_a_task(spark, scratch):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, scratch)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.text_sha256 for r in tokens.collect()} == {1: hashlib.sha256(b"some text").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
