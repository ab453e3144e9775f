"""Personal data: identifiers, and the words near them that give them away.

Email addresses, network addresses, card numbers and telephone numbers are found by
pattern. Taking them out isn't enough if a word that stays, such as a name, tells
whose they were. How much a word reveals is measured over all texts: if ``n`` of its
occurrences in the corpus are near an identifier, out of ``all``, then log2(all / n)
bits remain unknown about it (its information content less the mutual information
with the word). Words that leave no more than a set number of bits are removed from
the texts that hold the identifier; identifiers are generalised to their kind.

Copies of one text aren't independent evidence. So ``n`` counts different
surroundings of the word, and ``all`` every occurrence.

Only Spark's own expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm.tables import stored
from tallyfs.session import scratch_path
from tallyfs.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone", "word")

# Possessive, so that long texts need neither backtracking nor a deep stack. An address
# starts where a run of its characters does, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A number up to 255, with any zeros before it
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LETTER = r"[\p{L}\p{M}\p{N}]"
WORDS = rf"(?<!{LETTER}){LETTER}{{3,}}+"

NEAR = 100
CHUNK = 256


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def sums_before(values: Column) -> Column:
    """For each entry of an array, the sum of those before it.

    Appending to an array copies it, so sums are built in chunks; the work then grows
    with the array's length and not with its square.
    """
    def add(part):
        return F.aggregate(part, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def join(parts):
        return let(add(F.transform(parts, lambda p: F.element_at(p, -1))), lambda starts: F.flatten(F.transform(
            parts, lambda p, i: F.transform(F.slice(p, 1, F.size(p) - 1), lambda x: x + starts[i]))))

    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / CHUNK).cast("int")),
                         lambda i: add(F.slice(values, i * CHUNK + 1, CHUNK)))
    return let(chunks, join)


def matches(text: Column, pattern: Column, kind: int) -> Column:
    """All matches of ``pattern`` as an array of (start, kind, end, value, near).

    Positions count code points; the end is exclusive. ``near`` is the text on both
    sides, with the match left out.
    """
    length = lambda x: F.char_length(x).cast("long")

    def place(both):
        found, between = both["found"], both["between"]
        steps = F.transform(found, lambda value, i: length(value) + length(between[i]))
        return let(sums_before(steps), lambda before: F.transform(found, lambda value, i: F.struct(
            (before[i] + length(between[i])).alias("start"), F.lit(kind).alias("kind"),
            (before[i] + length(between[i]) + length(value)).alias("end"), value.alias("value"),
            F.concat(F.right(F.concat(F.lit(" "), between[i]), F.lit(NEAR)), F.lit(" | "),
                     F.left(F.concat(between[i + 1], F.lit(" ")), F.lit(NEAR))).alias("near"))))

    return let(F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between")), place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """The identifiers of a text, by start and then in the order of KINDS."""
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda s: F.length(digits(s["value"])).between(14, 19) & F.call_function("luhn_check", digits(s["value"])),
        "phone": lambda s: F.length(digits(s["value"])).between(10, 15),
    }
    return F.array_sort(F.concat(*[F.filter(matches(text, F.lit(PATTERNS[k]), KINDS.index(k)), valid[k]) for k in PATTERNS]))


def revealing_words(found: DataFrame, texts: DataFrame, bits: float, evidence: int, folder: str) -> DataFrame:
    """(kind, value, word) of identifiers and words that leave at most ``bits`` unknown."""
    words = F.regexp_extract_all(F.lower("near"), F.lit(WORDS + rf"(?!{LETTER}|$)"), F.lit(0))
    near = found.select("kind", "identifier", words.alias("words")).select("kind", "identifier", "words", F.posexplode("words").alias("i", "word"))
    beside = lambda step: F.get("words", F.col("i") + step)
    pairs = near.groupBy("kind", "identifier", "word").agg(F.countDistinct(F.struct(beside(-1).alias("a"), beside(1).alias("b"))).alias("n"))
    pairs = stored(pairs.where(F.col("n") >= evidence), f"{folder}/pairs")
    everywhere = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORDS), F.lit(0))).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("all"))
    return pairs.join(everywhere, "word").where(F.log2(F.col("all") / F.col("n")) <= bits).select("kind", "identifier", "word")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with its identifiers replaced by their kind in brackets, and words left out."""
    label = lambda s: F.when(s["kind"] == KINDS.index("word"), "").otherwise(
        F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit("]")))
    cut = lambda start, end: F.substring(text, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
    parts = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.array(F.lit("")).alias("parts")), lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(cut(done["at"], s["start"]), label(s)))).alias("parts")))
    return let(parts, lambda p: F.concat(F.array_join(p["parts"], ""), cut(p["at"], F.char_length(text).cast("long"))))


def find_personal_data(docs: DataFrame, bits: float = 1.0, evidence: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Identifiers in every text, and the words that reveal them.

    A word counts as revealing if it leaves at most ``bits`` unknown about an identifier
    and was seen near it in ``evidence`` different surroundings. It is marked wherever it
    occurs in texts that hold the identifier. Matches of different kinds may overlap.

    Returns for each row doc_id, spans (an array of start, kind, end and value, in this
    order; KINDS names the kinds) and clean_text: the text without them, null if there is
    nothing to take out. A null text is an empty one; every row, repeated ones too, has its own result.
    """
    folder = scratch_path(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = texts.withColumn("spans", identifiers(F.col("text"))).withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("text", F.when(F.size("spans") > 0, F.col("text")))
    marked = stored(marked, f"{folder}/marked")

    value = F.when(F.col("s.kind").isin(KINDS.index("card"), KINDS.index("phone")), digits(F.col("s.value"))).otherwise(F.lower("s.value"))
    found = marked.select("row", F.explode("spans").alias("s")).select("row", "s.kind", value.alias("identifier"), "s.near")
    revealing = stored(revealing_words(found, texts, bits, evidence, folder), f"{folder}/revealing")
    words = found.join(revealing, ["kind", "identifier"]).groupBy("row").agg(F.collect_set("word").alias("words"))
    pattern = F.concat(F.lit(rf"(?iu)(?<!{LETTER})(?:"), F.array_join("words", "|"), F.lit(rf")(?!{LETTER})"))
    words = marked.join(words, "row").select("row", matches(F.col("text"), pattern, KINDS.index("word")).alias("more"))
    words = stored(words, f"{folder}/words")

    spans = F.array_sort(F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")))
    return marked.join(words, "row", "left").select("doc_id", "text", F.transform(spans, lambda s: s.dropFields("near")).alias("spans")) \
        .select("doc_id", "spans", without_spans(F.col("text"), F.col("spans")).alias("clean_text"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of identifiers in all documents, and of the words that reveal them."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != KINDS.index("word"))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
