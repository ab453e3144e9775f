import random
import re

from tallyfs.llm import leaks
from tallyfs.llm.leaks import find_leaks


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def reference(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        have, hit, ids = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(window, len(w))
            for i in range(len(w) - n + 1) if n and item_id is not None else ():
                for j in range(len(have) - n + 1):
                    if have[j:j + n] == w[i:i + n]:
                        hit.update(range(j, j + n))
                        ids.add(str(item_id))
        out.append((doc_id, len(have), len(hit), sorted(ids)))
    return out


def check(spark, docs, items):
    got = find_leaks(spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, hits int, items string").repartition(3),
                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, reference(docs, items)))


def test_same_hits_as_comparing_every_position(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abé", k=2)) for _ in range(n))
    # made-up items and documents that repeat parts of them
    items = [(i, text(rng.randrange(10, 40))) for i in range(9)] + [(3, text(15)), (20, None), (21, ""), (None, text(20))]
    docs = []
    for i in range(60):
        item = words(items[rng.randrange(9)][1])
        a = rng.randrange(len(item) - 8)
        part = item[a:a + rng.randrange(8, 30)]
        docs.append((i, f"{text(rng.randrange(30))}, {'; '.join(part).upper()}.{text(rng.randrange(30))}"))
    docs += [(None, docs[0][1]), (1, docs[1][1]), (70, None), (71, ""), (72, "?! ."), (73, items[0][1] + " z" * 30_000)]
    check(spark, docs, items)
    check(spark, docs, items + [(30, text(6)), (31, text(9))])  # items shorter than a window
    check(spark, docs, [(1, "ab")])


def test_short_items_leave_the_search_for_others_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leaks, "scratch_path", lambda spark, name: f"{tmp_path}/{len(list(tmp_path.iterdir()))}")
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefg", k=3)) for _ in range(n))
    items = [(i, text(30)) for i in range(5)]
    docs = spark.createDataFrame([(i, text(200) + items[i % 5][1]) for i in range(20)], "doc_id long, text string")
    for more in ([], [(9, "zzz")]):
        find_leaks(docs, spark.createDataFrame(items + more, "item_id long, text string")).count()
    stored = lambda run, name: sorted(map(str, spark.read.parquet(f"{tmp_path}/{run}/{name}").collect()))
    for name in ("prints", "hits", "documents"):
        assert stored(0, name) == stored(1, name) != []


def test_empty_tables(spark):
    docs, items = [(1, "a b c")], [(1, "b")]
    check(spark, docs, [])
    check(spark, [], items)
