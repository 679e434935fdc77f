"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from shopstar.llm import lexical_search
from shopstar.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, counts in counted:
            m = 25 + 75 * counts.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_ranks_equal_brute_force(spark, odd_documents, monkeypatch):
    random = np.random.default_rng(11)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本"]
    texts = [" ".join(random.choice(words, random.integers(1, 40))) for _ in range(150)]
    odd = [row["text"] for row in odd_documents.collect()]
    docs = [*enumerate(texts), *((200 + i, text) for i, text in enumerate([*texts[:30], *odd])), (None, texts[0])]
    items = [(i, " ".join(random.choice(words, random.integers(1, 12)))) for i in range(90)]
    items += [(90, None), (91, ""), (92, "absent"), (93, "w1 " * 50), (94, "The quick, hello!")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "id").selectExpr("id", "text", "1 as query")
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 5000)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "MOST_OCCURRENCES", 20)  # a query of several columns
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    found = ranked_documents(table, spark.createDataFrame([*items, items[3]], "item_id long, text string"), top=7, id_column="id")
    assert found.columns == ["item_id", "rank", "id", "score"]
    assert {tuple(row) for row in found.collect()} == brute_force(docs, items, 7)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_documents(docs, items.where("false")).count() == 0
    assert [tuple(row) for row in ranked_documents(docs, items).collect()] == list(brute_force([(1, "a b")], [(1, "a")], 10))
