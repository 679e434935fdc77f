"""Texts with odd contents, and the folder of the vocabulary files."""

from __future__ import annotations

import os

import pytest

#: Made up for the tests: nulls, blanks, signs of several scripts, control characters and one endless word.
ODD_TEXTS = [
    None, "", " ", "   ", "\n\n", "a", "Hello world", " leading and trailing  ", "two  spaces   and\ttabs\r\nlines\n",
    "don't we'll I've it's 'tis ''s", "naïve café — “quoted” … ½ ²", "日本語のテキスト。漢字とかな", "مرحبا بالعالم", "🙂🙃 👩‍👩‍👧 é",
    "▁ already ▁▁marked", "x y z　w", "\x00\x01\x7f\x85", "<|endoftext|> inside <s> a </s> text <pad>", "[CLS] words [SEP] [MASK]",
    "1234567890 3.14 1,000,000 0x1F", "ab" * 3000, "The quick brown fox. " * 400, "#$%&*|<> ===---___", "İstanbul ǅ ß ﬁ", "A.B,C. end., U.S.A.",
]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, one of them twice, a row without an id, and a column whose name clashes with working columns."""
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None)], "doc_id long, text string, id string")
