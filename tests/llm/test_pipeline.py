"""The corpus pipeline from documents to packed sequences, on tables with nulls and repeated rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shopstar.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_end_in_full_sequences(spark, data_root, tokenizer_dir, folder):
    source = f"{data_root}/{folder}"
    packed = corpus_pipeline.run(spark, source).collect()
    known = {row["doc_id"] for row in read_table(spark, source, "documents").select("doc_id").collect()}
    kept = {row["doc_id"] for row in packed}
    assert kept <= known and len(kept) > len(known) / 3
    used = {}
    for row in packed:
        used[row["sequence_id"]] = used.get(row["sequence_id"], 0) + row["length"]
    assert max(used.values()) <= 2048


def test_stages_keep_the_columns_of_documents(spark, data_root):
    source = f"{data_root}/odd"
    documents = read_table(spark, source, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, source).columns == documents.columns
