import random
from collections import Counter

from tallyfs.llm.licences import KNOWN, find_licences, known_licences


def test_spellings_and_copyright_lines_do_not_count(spark, scratch):
    mit, isc = KNOWN[13][1], KNOWN[14][1]
    # made-up documents around public licence texts
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")),
            (2, "A story.\n\nreleased under the  MIT licence\nMore."), (3, isc.replace("\n", "\r\n")),
            (4, "We copyright laws and the MIT License."), (5, None), (6, ""), (7, "!!"), (8, "text " * 50_000),
            (9, "Intro\n\n© 2021 Me\n" + mit + "\n\nEnd"), (None, "Licensed under CC BY-NC 4.0"), (2, "Licensed under the MIT License")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    got = {tuple(r) for r in find_licences(docs, known_licences(spark), scratch).collect()}
    assert got == {(1, "MIT", True, 1), (2, "MIT", True, 2), (3, "ISC", True, 1), (9, "MIT", False, 1), (None, "CC-BY-NC-4.0", True, 1)}


def test_licences_of_several_paragraphs(spark, scratch):
    mit = " ".join(KNOWN[13][1].split())
    for start in ("The above copyright", "THE SOFTWARE IS"):
        mit = mit.replace(start, "\n\n" + start)
    header = "\n".join("# " + line for line in mit.replace(", ", ",\n").split("\n"))
    # made-up documents around a public licence text
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit), (2, "A story.\n\n" + mit + "\n\nThe end."),
            (3, header + "\n\nimport os\n"), (4, mit + "\n\n" + mit), (5, mit[:-20]), (6, mit)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark), scratch)
    assert {tuple(r) for r in found.collect()} == {
        (1, "MIT", True, 1), (2, "MIT", False, 1), (3, "MIT", False, 1), (4, "MIT", False, 2), (6, "MIT", True, 1)}


def test_short_notices_anywhere(spark, scratch):
    # made-up sentences around common notices
    rows = [(1, "A tool. This project is licensed under the terms\nof the MIT license. Have fun."),
            (2, "It is licensed under the MIT License, and\n# licensed under CC BY\n# 4.0."),
            (3, "Licensed under the MIT"), (4, "License. Licensed under the"), (5, "unlicensed under the MIT License"),
            (6, KNOWN[15][1] + "\n\nlicensed under the apache license, version 2.0"), (7, "licensed under the MIT License " * 3),
            (7, "licensed under the MIT License " * 3)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark), scratch)
    assert {tuple(r) for r in found.collect()} == {
        (1, "MIT", False, 1), (2, "MIT", False, 1), (2, "CC-BY-4.0", False, 1), (6, "Apache-2.0", False, 2), (7, "MIT", False, 3)}


def test_same_as_searching_for_every_licence(spark, scratch):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices("abc", k=n))
    # made-up licences of few different words, so that many begin or end alike
    licences = [(f"L{i}", text(n)) for i, n in enumerate([1, 3, 4, 5, 6, 6, 7, 7, 8, 9, 11, 12])]
    docs = [(i, text(rng.randrange(60))) for i in range(80)]
    got = find_licences(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(licences, "licence string, text string"), scratch)
    expected = Counter()
    for doc_id, words in ((i, t.split()) for i, t in docs):
        places = [(a, a + len(w), name) for name, w in ((n, t.split()) for n, t in licences)
                  for a in range(len(words)) if words[a:a + len(w)] == w]
        for a, b, name in places:
            if not any(c <= a and b <= d and (c, d) != (a, b) for c, d, _ in places):
                expected[doc_id, name] += 1
    assert {(r.doc_id, r.licence): r.places for r in got.collect()} == dict(expected)


def test_full_texts_of_common_licences(spark, scratch):
    texts = {r.licence: r.text for r in known_licences(spark).collect() if len(r.text) > 1000}
    wanted = {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"}
    assert wanted <= set(texts)
    docs = spark.createDataFrame([(name, f"A title\n\n{text}\n\nMore.") for name, text in texts.items()], "doc_id string, text string")
    found = {(r.doc_id, r.licence) for r in find_licences(docs, known_licences(spark), scratch).collect()}
    assert {(name, name) for name in wanted} <= found and all(a == b for a, b in found)


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string"), known_licences(spark)).count() == 0
