"""Spelling variants against edit distances of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from shopstar.llm import spelling_variants as variants


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("block", [8192, 64])  # 64: buckets are dealt out in blocks
def test_variants_equal_all_pairs(spark, odd_documents, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK_WORDS", block)
    random = np.random.default_rng(12)
    words = {"".join(random.choice(list("abé"), random.integers(5, 9))) for _ in range(300)}
    words |= {"ab" * 300, "ab" * 300 + "a", "b" * 700, "ÉCOLE", "école", "écoles", "aaaaa", "aaaaaa", "aaaaaaa"}
    texts = [" ".join([word] * int(times)) for word, times in zip(sorted(words), random.zipf(1.5, len(words)).clip(1, 60), strict=True)]
    texts += [row["text"] for row in odd_documents.collect()] + ["ab" * 300] * 3
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    found = {tuple(row) for row in variants.spelling_variants(docs).collect()}
    assert found == brute_force(texts)
    assert any(row[1] and row[2] != row[1] for row in found)  # a form of a form


def test_no_texts_have_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert variants.spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
