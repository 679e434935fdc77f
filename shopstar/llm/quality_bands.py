"""Quality rules: plain text statistics and compression bands.

Text that repeats itself compresses far better than prose, and encoded or random data far
worse. What is usual depends on length, so each length has its own band of zstandard
ratios, for whole documents and for fixed chunks of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.sources.tables import read_table

#: From so many bytes on: the least and the largest usual compressed size, as a part of the text.
BANDS = ((0, 0.0, 9.9), (128, 0.42, 1.05), (256, 0.38, 0.95), (512, 0.35, 0.85), (1024, 0.32, 0.76), (4096, 0.28, 0.72), (16384, 0.22, 0.70), (65536, 0.18, 0.70))
CHUNK_BYTES = 4096
MOST_ODD_CHUNKS = 0.25
WINDOW = 8
WHITE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "ratio": "double", "odd_chunks": "double", "in_band": "boolean"}


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def ratio(data: bytes) -> tuple[float, bool]:
    """Compressed size as a part of the data, and whether it is usual for this length."""
    part = len(compressor().compress(data)) / len(data)
    low, high = next((low, high) for size, low, high in reversed(BANDS) if len(data) >= size)
    return part, low <= part <= high


def measure(text: str) -> tuple:
    """All fields of one text, in the order of ``FIELDS``."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    white = len(data) - len(data.translate(None, WHITE))
    part, usual = ratio(data) if data else (None, True)
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    odd = sum(len(chunk) for chunk in chunks if not ratio(chunk)[1]) / len(data) if data else 0.0
    return (
        len(words), len(text) - white, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), part, odd, usual and odd <= MOST_ODD_CHUNKS,
    )


def text_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, *FIELDS)``: counts of each whole text, its compression ratio and the bands' verdict.

    Words are separated by ASCII white space. ``odd_chunks`` is the part of the bytes
    in chunks outside their band, of 4,096 bytes each and a shorter last one; ``in_band``
    holds if the document lies in its band and ``odd_chunks`` is at most a quarter. A null text counts as empty: all
    counts 0, ratio null, in band. A null id stays null; repeated rows are measured each;
    other columns are ignored, whatever their names; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            columns = zip(*map(measure, texts_of(batch)), strict=True)
            kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
            fields = [pa.array(values, kinds[kind]) for values, kind in zip(columns, FIELDS.values(), strict=True)]
            yield pa.record_batch([batch.column("id"), *fields], names=[id_column, *FIELDS])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, {fields}")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict of every document: too short or repetitive texts fail before the bands count."""
    measured = text_quality(read_table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "odd_chunks",
    )
