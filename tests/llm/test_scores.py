"""Languages and toxicity on held-out texts, quality counts against plain loops, and licences."""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm.language_mixture import document_languages
from shopstar.llm.license_scan import scan_licenses
from shopstar.llm.license_texts import TEXTS, known_texts, long_texts
from shopstar.llm.quality_bands import text_quality
from shopstar.llm.toxicity import EvidenceTable, toxicity_scores

#: A few common words of each language, from which the tests make up texts.
WORDS = {
    "en": "the house stands near a river where children often play with their friends after school".split(),
    "de": "das haus steht neben einem fluss wo kinder nach der schule oft mit ihren freunden spielen".split(),
    "fr": "la maison se trouve près de cette rivière où les enfants jouent souvent avec leurs amis".split(),
}
#: Made-up insults, so that the tests need no real ones.
INSULTS = "grobnik flurzhead snivelwort dunklump".split()


def sentences(random, words, n):
    return " ".join(random.choice(words, n))


def test_languages_of_held_out_texts(spark):
    random = np.random.default_rng(1)
    rows = [(i, sentences(random, WORDS[lang], 30), lang) for i, lang in enumerate(random.choice(list(WORDS), 300).tolist())]
    mixed = sentences(random, WORDS["de"], 120) + " " + sentences(random, WORDS["fr"], 60)
    odd = [(1000, None, "en"), (1001, "", "en"), (1002, "123 !?", None), (None, "the house near the river", None), (1003, mixed, None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string").withColumn("score", F.lit("clashes"))
    found = {row["doc_id"]: row for row in document_languages(docs).collect()}
    assert len(found) == len(rows) + len(odd)
    unseen = [(found[i]["lang_pred"], lang) for i, _, lang in rows if found[i]["held_out"]]
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, *_ in rows)
    assert len(unseen) > 50 and np.mean([a == b for a, b in unseen]) > 0.98
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert found[None]["lang_pred"] == "en"
    assert found[1003]["languages"] == ["de", "fr"] and abs(found[1003]["parts"][0] - 2 / 3) < 0.1


def test_languages_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [row["lang_pred"] for row in document_languages(docs).collect()] == ["und"]
    assert document_languages(docs.where("false")).count() == 0


def test_toxicity_of_held_out_texts(spark):
    random = np.random.default_rng(2)
    parts = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    ordinary = ["".join(random.choice(parts, random.integers(1, 4))) for _ in range(3000)]  # made-up words of all kinds
    rows, labels = [], []
    for i in range(600):
        toxic = int(random.random() < 0.3)
        words = random.choice(ordinary, 40).tolist()
        if toxic:
            words[5:8] = ["you", str(random.choice(INSULTS)), str(random.choice(INSULTS))]
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "no id")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (900, None), (None, 1)], "doc_id long, toxic int")
    found = {row["doc_id"]: row for row in toxicity_scores(docs, marks).collect()}
    assert len(found) == len(rows) + 3
    unseen = [(found[i]["predicted"], toxic) for i, toxic in labels if found[i]["held_out"]]
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in labels)
    assert len(unseen) > 80 and np.mean([a == b for a, b in unseen]) > 0.95
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5) for row in found.values())
    assert found[900]["score"] == found[901]["score"] and found[901]["predicted"] == 0


def test_evidence_of_each_gram_is_its_own():
    random = np.random.default_rng(7)
    known = dict(zip(random.integers(0, 2**63, 5000, dtype=np.uint64).tolist(), random.normal(size=5000).astype(np.float32).tolist()))
    table = EvidenceTable(np.array(list(known), np.uint64), np.array(list(known.values())))
    same_place = [gram ^ (1 << 62) for gram in known]  # equal in all bits that the first look compares
    asked = [*known, *same_place, 0, 2**64 - 1]
    assert table.of(np.array(asked, np.uint64)).tolist() == [known.get(gram, 0.0) for gram in asked]
    nothing = EvidenceTable(np.zeros(0, np.uint64), np.zeros(0))
    assert nothing.of(np.array([1, 2], np.uint64)).tolist() == [0, 0]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    assert [row["predicted"] for row in toxicity_scores(docs, marks).collect()] == [0, 0]
    assert toxicity_scores(docs.where("false"), marks).count() == 0


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_loops(spark, odd_documents):
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(list("abc"), 60)) + "\nsame line\n \nsame line\n" for _ in range(20)]
    docs = odd_documents.select("doc_id", "text").where("length(text) < 3000 OR text IS NULL")
    docs = docs.union(spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts)], "doc_id long, text string"))
    order = lambda row: (row[0] is None, row)
    got = [(row["doc_id"], row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) for row in text_quality(docs).collect()]
    assert sorted(got, key=order) == sorted(((row["doc_id"], *plain_counts(row["text"] or "")) for row in docs.collect()), key=order)


def test_compression_bands(spark):
    random = np.random.default_rng(4)
    prose = " ".join("".join(random.choice(list("etaoinshrdlu"), random.integers(2, 9))) for _ in range(300))
    noise = base64.b64encode(random.bytes(6000)).decode()
    docs = spark.createDataFrame([(1, prose), (2, "buy now " * 500), (3, noise), (4, None)], "doc_id long, text string")
    assert {row["doc_id"]: row["in_band"] for row in text_quality(docs).collect()} == {1: True, 2: False, 3: False, 4: True}


def test_odd_end_of_a_text_counts(spark):
    random = np.random.default_rng(4)
    prose = " ".join("".join(random.choice(list("etaoinshrdlu"), random.integers(2, 9))) for _ in range(900))[:4096]
    noise = base64.b64encode(random.bytes(3000)).decode()[:3900]
    docs = spark.createDataFrame([(1, prose + noise), (2, prose + prose[::-1][:3900])], "doc_id long, text string")
    found = {row["doc_id"]: (row["odd_chunks"], row["in_band"]) for row in text_quality(docs).collect()}
    assert found == {1: (3900 / 7996, False), 2: (0.0, True)}


def test_whole_long_licences(spark):
    texts = long_texts()
    docs = spark.createDataFrame([(i, " ".join(text.split(" ")).upper()) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = scan_licenses(docs, spark.createDataFrame(known_texts(), "license string, text string"))
    assert {row["doc_id"]: row["license"] for row in found.collect()} == {i: license for i, (license, _) in enumerate(texts)}
    assert {license for license, _ in texts} >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"}


def test_licences(spark):
    known = spark.createDataFrame(known_texts(), "license string, text string")
    mit = dict(reversed(TEXTS))["MIT"]
    rows = [
        (1, "Copyright (c) 2019 A. Writer\n\n" + mit.upper().replace("\n", "\n\n")),
        (2, mit + "\nAnd one more condition."),
        (3, "A story.\nLicenced under the MIT Licence.\nThe end."),
        (4, "SPDX-License-Identifier: Apache-2.0"),
        (5, None), (6, ""), (7, "Copyright 2020 Somebody"), (None, mit), (8, "words " * 50_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("clashes"))
    found = {row["doc_id"]: (row["license"], row["notices"]) for row in scan_licenses(docs, known).collect()}
    assert len(found) == len(rows)
    assert found[1][0] == "MIT" and found[2][0] is None and found[3] == (None, ["MIT"])
    assert found[4] == ("Apache-2.0", ["Apache-2.0"])
    assert all(found[i] == (None, []) for i in (5, 6, 7, 8, None))
    assert scan_licenses(docs.where("false"), known).count() == 0
