import random
import re

from tallyfs.llm.personal_data import KINDS, find_personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def reference(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else 0, 14 <= len(digits) <= 19 and luhn(digits),
                    10 <= len(digits) <= 15][kind]:
                out.append((m.start(), kind, m.end(), m[0]))
    return sorted(out)


def test_same_identifiers_as_the_plain_patterns(spark):
    rng = random.Random(9)
    # made-up numbers and addresses, cut and joined at random
    parts = ["a@b.com", "x.y_z@mail-1.example.org", "@", ".", "-", " ", "+", "é", "😀", "\n", "10.0.0.255", "0.0.0.000", "256.1.1.1", "1.2.3.", "(", ")",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+44 20 7946 0958", "0", "17", "abc", "_", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]
    texts += [None, "", "1 " * 100_000, "a" * 100_000 + "@", "+1 (743) 555-3824, " * 5000, "00000000000.1.1.1"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.spans if KINDS[s.kind] != "word"] for r in find_personal_data(df).collect()}
    assert all(got[i] == reference(t) for i, t in enumerate(texts)) and len(got) == len(texts)


def test_words_that_reveal_an_identifier(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choices("some plain words that occur all over the place".split(), k=n))
    # a made-up person whose name is hardly found without the address
    texts = [f"{filler(9)} Zoltan {filler(2)} z.k@mail.example.com. {filler(30)}" + ", ZOLTAN" * (i < 2) for i in range(9)]
    copies = ["Unusual notice: write to info@shop.example.com for unusual offers " + filler(3)] * 20
    rows = [*enumerate(texts + copies + [filler(40) for _ in range(50)] + ["Zoltan, without address"]), (None, None), (3, texts[3])]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows)
    text_of = dict(rows)
    for r in got:
        words = [s for s in r.spans if KINDS[s.kind] == "word"]
        text = text_of[r.doc_id]
        if r.doc_id is not None and r.doc_id < 9:
            assert {s.value for s in words} == ({"Zoltan", "ZOLTAN"} if r.doc_id < 2 else {"Zoltan"}) and all(text[s.start:s.end] == s.value for s in words)
            assert r.clean_text == text.replace("Zoltan", "").replace("ZOLTAN", "").replace("z.k@mail.example.com", "[email]")
        else:
            assert not words and (r.clean_text is None) == (not r.spans)


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
