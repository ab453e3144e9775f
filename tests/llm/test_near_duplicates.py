import random
import re

from tallyfs.llm.components import components
from tallyfs.llm import near_duplicates as near_duplicates_module
from tallyfs.llm.near_duplicates import near_duplicates


def reference(rows, percent=85):
    """Components by comparing all pairs of sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None]
        component = min(ids, default=None)
        out.append((doc_id, len(sets[i]), component, doc_id == component))
    return out


def test_same_groups_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    texts = []
    for _ in range(12):  # made-up originals, each with copies that differ in some words
        base = [word() for _ in range(rng.choice([4, 6, 30, 200]))]
        for edits in (0, 0, 1, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" \n".join(copy))
    texts += [None, "", "  \t", "one", "One", "one two", "\x00 nul", "x " * 50_000, "X " * 50_000]
    rng.shuffle(texts)
    rows = [(i + 3, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[0]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, bands int, root string")
    got = near_duplicates(docs.repartition(4))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, reference(rows)))


def test_pairs_made_from_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "CELL_ROWS", 30)
    rng, texts = random.Random(5), []
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    template = [word() for _ in range(2000)]

    def changed(text, edits):
        text = list(text)
        for i in rng.sample(range(0, 2000, 5), edits):
            text[i] = word()
        return text

    for _ in range(50):  # made-up pairs at 86 %; different pairs are at 83 %
        base = changed(template, 4)
        texts += [" ".join(changed(base, 15)), " ".join(changed(base, 15))]
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, got.collect())) == sorted(reference(rows))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark, scratch):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links, scratch).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
