import math
import random

from tallyfs.llm import vector_search


def test_same_as_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BINS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 9)
    rng = random.Random(2)
    # made-up vectors with many ties, and some that can't take part
    rows = [(i, [rng.choice([-0.5, 0.001, 0.5, 1.7]) for _ in range(4)]) for i in range(300)]
    rows += [(i, [1.7, 1.7, 1.7, 1.7]) for i in range(300, 400)]
    rows += [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0]), (450, [math.nan] * 4), (500, [math.inf] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(4)
    got = vector_search.nearest(df, df.where("vec_id % 10 = 0"), k=5).collect()

    good = {i: [math.floor(256 * x) for x in v] for i, v in rows[:400]}
    expected = []
    for q in range(0, 400, 10):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == expected


def test_repeated_rows_count_once(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randrange(-9, 9)) for _ in range(4)]) for i in range(40)]
    df = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>").repartition(4)
    got = vector_search.nearest(df, df.where("vec_id < 5"), k=5, scale=1).collect()
    expected = []
    for q in range(5):
        scores = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i) for i, v in rows if i != q)
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == expected


def test_fewer_vectors_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df.where("vec_id = 0"), k=5, scale=1).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2), (0, 2, 2, -1)]
    assert vector_search.nearest(df.limit(0), df.where("vec_id = 0")).count() == 0
    assert vector_search.nearest(df, df.limit(0)).count() == 0
