"""Known licence texts in documents, by digests of their canonical form.

Texts that say the same get the same canonical form: case, punctuation and white
space don't count, copyright lines are left out, and spellings that licences use for
each other become one. A licence is found wherever its words stand in a document: where
its first and last words lie at the right distance, the text between them is digested,
and the digests are joined with those of known licences.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfs.llm.batches import with_computed
from tallyfs.llm.tables import stored
from tallyfs.llm.words import SPACED, Words, find_words, gram_hashes
from tallyfs.session import scratch_path
from tallyfs.sources.tables import table_path

# A line that only names who holds the rights.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(copyright\b[^\p{L}\n]*(\d|\(c\)|©)|\(c\)|©|all rights reserved)[^\n]*$"
# Spellings that are the same in a licence, in lower-case words without punctuation: (pattern, common form).
SPELLINGS = [
    (r"\b(sub|non)(licen|commercial)", "$1 $2"), (r"\blicenc", "licens"), (r"\b(copyright\s)(owner|holder)s?\b", "$1holder"),
    (r"\bfavour", "favor"), (r"\bhttps\b", "http"), (r"\bmerchantibility", "merchantability"), (r"\bpercent", "per cent"),
    (r"\bv(ersion)?(?=\d)", "version "), (r"\bv(?=\s\d)", "version"),
]

# Words at either end of a licence that are compared before a text is digested.
END_WORDS = 5
# Words that a heading such as "The MIT License (MIT)" may have.
TITLE_WORDS = 8

# Public licence texts and the one-line notices in common use.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
     NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
     EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
     ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
     DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
     SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
     IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
     INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
     IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
     PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
]


def common_words(text: Column) -> Column:
    """The words of a text in their common spelling, on the same lines as before.
    Copyright lines and lines without words are empty."""
    text = F.replace(F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    text = F.replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), F.lit("&"), F.lit(" and "))
    # single spaces, by far the most common, need no replacement
    text = F.regexp_replace(text, r" ?[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*| {2,}", " ")
    text = F.replace(F.replace(text, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    for pattern, common in SPELLINGS:
        text = F.regexp_replace(text, pattern, common)
    return F.trim(text)


def canonical(words: Column) -> Column:
    """What two licence texts have in common when they say the same: their common words on one line."""
    return F.trim(F.regexp_replace(F.translate(words, "\n", " "), " {2,}", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts: licence (an SPDX name) and text.

    Full texts are the files of ``licence_texts``, from the first to the last of their
    terms. Their conditions may also be listed without numbers."""
    full = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    plain = [(name, re.sub(r"(?m)^\s*\d\.\s", "", text)) for name, text in full if name.startswith("BSD")]
    return spark.createDataFrame(KNOWN + full + plain, "licence string, text string")


def _ends(texts: pa.Array) -> list:
    """Each text's number of words, how many of them its ends have, and hashes of its ends."""
    words = find_words(texts, SPACED)
    size = np.diff(words.first)
    end = np.minimum(size, END_WORDS)
    head, tail = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
    for n in np.unique(end[end > 0]).tolist():
        at = end == n
        head[at] = gram_hashes(words.hashes, n, words.first[:-1][at])
        tail[at] = gram_hashes(words.hashes, n, words.first[1:][at] - n)
    return [pa.array(size), pa.array(end), pa.array(head.view(np.int64)), pa.array(tail.view(np.int64))]


def _between(words: Words, start: int, end: int) -> bytes:
    """The words from ``start`` up to ``end``, joined by single spaces."""
    return b" ".join(words.data[words.starts[start]:words.ends[end - 1]].tobytes().split()) if end > start else b""


def _candidates(known: dict[int, np.ndarray], texts: pa.Array) -> list:
    """Where each text has both ends of a licence: start, end and digest of the words
    between, and what precedes them if they end the text and only a title may come before.

    ``known`` has, for each number of words that ends may have, rows of head, tail and
    size in order of the heads."""
    words = find_words(texts, SPACED)
    places = [np.zeros((0, 3), np.int64)]
    for n, ends in known.items():
        hashes = gram_hashes(words.hashes, n).view(np.int64)
        first, last = np.searchsorted(ends[:, 0], hashes, "left"), np.searchsorted(ends[:, 0], hashes, "right")
        at = np.flatnonzero(last > first)
        count = (last - first)[at]
        licence = np.arange(count.sum()) + np.repeat(first[at] - (np.cumsum(count) - count), count)
        start = np.repeat(at, count)
        end, row = start + ends[licence, 2], np.searchsorted(words.first, start, "right") - 1
        fits = end <= words.first[row + 1]
        start, end, row, licence = start[fits], end[fits], row[fits], licence[fits]
        same = hashes[end - n] == ends[licence, 1]
        places.append(np.stack([row, start, end], axis=1)[same])
    found = [[] for _ in range(len(words))]
    for row, start, end in np.unique(np.concatenate(places), axis=0).tolist():
        first, last = words.first[row], words.first[row + 1]
        alone = end == last and start - first <= TITLE_WORDS
        found[row].append({"start": start - first, "end": end - first, "title": _between(words, first, start).decode() if alone else None,
                           "digest": hashlib.sha256(_between(words, start, end)).hexdigest()})
    return [pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("title", pa.string()), ("digest", pa.string())])))]


def find_licences(docs: DataFrame, licences: DataFrame, folder: str | None = None) -> DataFrame:
    """The licences that documents state, alone or anywhere in their text.

    ``docs`` has doc_id and text, ``licences`` licence and text; four numbers for each of the
    licences are held by every task. Returns doc_id, licence, whole (the document says
    nothing else, but may have a title) and places (how often it is stated), a row for each
    pair. A notice inside a longer licence is part of that one. Null texts and texts without letters or
    digits match nothing. Rows with the same doc_id count as one document, and repeated rows once.
    """
    folder = folder or scratch_path(docs.sparkSession, "licences")
    known = stored(with_computed(licences.select("licence", canonical(common_words(F.col("text"))).alias("words")).where("words != ''"),
                                 "words", "size long, ends long, head long, tail long", _ends)
                   .withColumn("digest", F.sha2(F.col("words").cast("binary"), 256)).drop("words"), f"{folder}/known")
    ends = {}
    for r in known.select("ends", "head", "tail", "size").distinct().orderBy("ends", "head", "tail", "size").collect():
        ends.setdefault(r.ends, []).append((r.head, r["tail"], r["size"]))
    ends = {n: np.array(rows, np.int64) for n, rows in ends.items()}
    names = known.groupBy("digest").agg(F.collect_set("licence").alias("licences"))

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), common_words(F.col("text")).alias("words"))
    found = with_computed(texts, "words", "found array<struct<start: long, end: long, title: string, digest: string>>",
                          lambda c: _candidates(ends, c)).select("doc_id", "text_key", F.inline("found"))
    # in this order a place is inside an earlier one if it doesn't end behind all of them
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    stated = (found.join(names, "digest").withColumn("covered", F.max("end").over(earlier))
              .where("covered is null or end > covered").withColumn("licence", F.explode("licences")))
    heading = F.split("title", " ")
    named = F.array_contains(heading, F.lower(F.regexp_extract("licence", r"^\w+", 0))) & F.array_contains(heading, "license")
    return (stated.withColumn("whole", F.coalesce((F.col("title") == "") | named, F.lit(False)))
            .groupBy("doc_id", "licence").agg(F.max("whole").alias("whole"), F.count(F.lit(1)).alias("places")))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return find_licences(spark.read.parquet(table_path(tables_dir, "documents")), known_licences(spark))
