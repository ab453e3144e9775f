import math
import random

from tallyfs.llm import hard_negatives
from tallyfs.llm.hard_negatives import hard_negatives as mine


def reference(rows, anchors, k=5):
    """Negatives by sorting all scores."""
    out = []
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:k]:
            near = [(-s, i) for s, i in scores if rows[i][0] != label and 80 * p <= -100 * s <= 100 * p][:k]
            out += [(a, positive, r + 1, i, p, s) for r, (s, i) in enumerate(near)]
    return sorted(out)


def test_same_as_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "BATCH_ROWS", 33)
    rng = random.Random(8)
    # made-up vectors: wide and narrow groups, many ties, and a very common one
    rows = {}
    for i in range(600):
        group = [random.Random(100 * (i % 9) + d).choice([-9, 0, 4, 12]) for d in range(20)]
        rows[i] = (rng.randrange(3), [g + rng.choice([-1, 0, 0, 1]) for g in group] if i % 4 else [3] * 20)
    table = [(i, label, [float(x) for x in v], "a") for i, (label, v) in rows.items()]
    table += [(5, *rows[5], "repeated")] + [(700, None, [1.0], ""), (701, 1, None, ""), (702, 1, [None] * 20, ""),
                                             (710, 1, [math.nan] * 20, ""), (720, 1, [math.inf] * 20, ""), (None, 1, [1.0] * 20, ""), (730, 1, [], "")]
    table = [(i, label, v and [x if x is None else float(x) for x in v], w) for i, label, v, w in table]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<float>, windows string").repartition(4)
    got = mine(df, df.where("vec_id % 10 = 0"), scale=1)
    expected = reference(rows, range(0, 600, 10))
    assert len(expected) > 500
    assert sorted(map(tuple, got.collect())) == expected


def test_small_tables(spark):
    df = spark.createDataFrame([(0, 1, [2.0]), (1, 1, [1.0]), (2, 2, [1.0]), (3, 2, [-1.0]), (4, 1, [-5.0])],
                               "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, mine(df, df.where("vec_id = 0"), scale=1).collect())) == [(0, 1, 1, 2, 2, 2)]
    assert mine(df.limit(0), df).count() == 0 and mine(df, df.limit(0)).count() == 0
