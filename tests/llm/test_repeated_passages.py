"""Removal of repeated passages against a table of all 50-byte strings."""

from __future__ import annotations

import numpy as np
import pytest

from shopstar.llm import repeated_passages as passages


def brute_force(docs: list[tuple]) -> list[tuple]:
    last = 1 << 62
    texts = [(last if doc is None else doc, doc, (text or "").encode()) for doc, text in docs]
    holder = {}
    for order, _, text in texts:
        for i in range(len(text) - 49):
            holder[text[i : i + 50]] = min(holder.get(text[i : i + 50], last), order)
    rows = []
    for order, doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if holder[text[i : i + 50]] < order:
                gone[i : i + 50] = True
        kept = bytes(byte for byte, out in zip(text, gone, strict=False) if not out)
        rows.append((doc, len(text), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]), kept))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("part_bytes", [4_000_000, 3000])  # one part, or many parts and buckets
def test_kept_bytes_equal_brute_force(spark, odd_documents, monkeypatch, part_bytes):
    for name in ("PART_BYTES", "HASH_BYTES", "SUFFIX_BYTES"):
        monkeypatch.setattr(passages, name, part_bytes)
    random = np.random.default_rng(13)
    letters = np.array(list("abcdefghijklmnopqé "))
    shared = ["".join(random.choice(letters, size)) for size in (49, 50, 51, 120, 700)]
    docs = [(int(doc), "".join(str(random.choice(shared)) if random.random() < 0.4 else "".join(random.choice(letters, 60)) for _ in range(random.integers(1, 7)))) for doc in random.permutation(60)]
    docs += [(100 + i, "x" * (45 + i)) for i in range(12)] + [(200 + i, docs[3][1]) for i in range(20)] + [(300, "ab" * 400), (301, "ba" * 300)]
    docs += [(row["doc_id"] and row["doc_id"] + 400, row["text"]) for row in odd_documents.collect()] + [(None, docs[0][1]), docs[5]]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "1 as part")
    found = [(*row[:4], bytes(row[4])) for row in passages.without_repeated_passages(table).collect()]
    assert sorted(found, key=repr) == brute_force(docs)


def test_long_texts_are_walked_in_pieces():
    random = np.random.default_rng(14)
    text = bytes(random.integers(97, 100, passages.PIECE * 2 + 1234).astype(np.uint8))
    found = passages.Runs([text, b"short", text[:60]])
    assert np.bincount(found.text, found.count).tolist() == [len(text) - 49, 0, 11]
    starts = np.concatenate([np.arange(s, s + n) for s, n in zip(found.start[found.text == 0], found.count[found.text == 0], strict=True)])
    assert np.array_equal(np.sort(starts), np.arange(len(text) - 49))


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
