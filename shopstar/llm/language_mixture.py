"""Language identification as a mixture of languages per document.

Each word has a likelihood under every learned language, from counts of character
trigrams. Expectation-maximisation finds the proportions in which languages make up a
document's words. Of the sets of one, two or three languages, the one with the best
likelihood after a penalty for every language is kept; its largest part is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.llm.char_grams import gram_hashes, text_points
from shopstar.sources.tables import read_table

ORDER = 3
#: Trigram counts have so many slots for each language, whatever the corpus.
SLOTS = 1 << 17
MOST_LANGUAGES = 3
ROUNDS = 8
UNKNOWN = "und"
FIELDS = "lang_pred string, score double, languages array<string>, parts array<double>"


def gram_places(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slots and code points of texts laid end to end, and where each text starts."""
    points, first = text_points([text.lower() for text in texts], ORDER)
    return (gram_hashes(points, ORDER) % np.uint64(SLOTS)).astype(np.int64), points[ORDER - 1 :], first - ORDER + 1


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, slot, n)`` over all ``(text, lang)`` rows, counted once within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in bounded_batches(batches):
            slots, points, first = gram_places(texts_of(batch))
            names, which = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            owner = np.repeat(which, np.diff(np.append(first, len(points) + ORDER - 1)))[: len(points)]
            for i, name in enumerate(names):
                found = np.bincount(slots[(owner == i) & (points > 0)], minlength=SLOTS)
                counts[name] = counts[name] + found if name in counts else found
        for name, found in counts.items():
            slots = np.flatnonzero(found)
            yield pa.record_batch([pa.array([name] * len(slots)), pa.array(slots), pa.array(found[slots])], names=["lang", "slot", "n"])

    return labelled.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def language_table(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learned languages and the log-probability of every slot under each: as many rows as slots."""
    rows = counts.toPandas()  # at most SLOTS rows for each language
    names = sorted(rows["lang"].unique())
    table = np.zeros((SLOTS, len(names)))
    table[rows["slot"].to_numpy(int), np.searchsorted(names, rows["lang"])] = rows["n"]
    return names, np.log((table + 0.05) / (table.sum(0) + 0.05 * SLOTS)).astype(np.float32)


def mixture(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and its log-likelihood.

    ``words`` holds likelihoods, one row a word; the documents' words lie end to end.
    """
    parts = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        share = words * np.repeat(parts, sizes, 0)
        total = share.sum(1)
        parts = np.add.reduceat(share / total[:, None], begins) / sizes[:, None]
    return parts, np.add.reduceat(np.log(total), begins)


def identify(texts: list[str], names: list[str], table: np.ndarray) -> list[tuple]:
    """Prediction, its share, and the languages with their proportions, for every text."""
    answers: list[tuple] = [(UNKNOWN, 0.0, [], [])] * len(texts)
    if not names or not texts:
        return answers
    slots, points, first = gram_places(texts)
    signs = np.unique(points)
    blank = np.array([point == 0 or chr(point).isspace() for point in signs.tolist()])[np.searchsorted(signs, points)]
    begins = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    readable = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if not readable:
        return answers
    logs = np.add.reduceat(np.where(blank[:, None], np.float32(0), table[slots]), begins).astype(np.float64)
    best = logs.max(1, keepdims=True)
    words = np.exp(np.maximum(logs - best, -30))
    bounds = np.searchsorted(begins, np.append(first, len(points) + ORDER))
    keep = np.array(readable)
    sizes = bounds[keep + 1] - bounds[keep]
    words = words[np.repeat(bounds[keep] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    starts = np.cumsum(sizes) - sizes
    parts, _ = mixture(words, starts, sizes, np.ones((len(keep), len(names))))
    rank = np.argsort(np.argsort(-parts, 1, kind="stable"), 1)
    chosen, value = parts, np.full(len(keep), -np.inf)
    for size in range(1, min(MOST_LANGUAGES, len(names)) + 1):
        found, likelihood = mixture(words, starts, sizes, (rank < size).astype(float))
        likelihood = likelihood - 3 * size * np.log(sizes + 1)
        better = likelihood > value
        chosen, value = np.where(better[:, None], found, chosen), np.maximum(value, likelihood)
    for i, row in zip(readable, chosen, strict=True):
        order = [int(k) for k in np.argsort(-row, kind="stable") if row[k] > 0]
        answers[i] = (names[order[0]], min(1.0, float(row[order[0]])), [names[k] for k in order], [float(row[k]) for k in order])
    return answers


def held_out(id_column: str) -> Column:
    """Every third row by the id's checksum; a null id is always held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_languages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, held_out, lang_pred, score, languages, parts)`` of every text in ``docs``.

    ``docs`` has the id, ``text`` and ``lang``, which may be null. Languages are learned
    from the rows that are not held out, all of them. ``score`` is the predicted language's
    part of the document's words. A text that is null or without letters is ``und`` with
    score 0, and so is every text if no language can be learned. A null id stays null;
    repeated rows are judged each; other columns are ignored.
    """
    known = docs.where(~held_out(id_column) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    names, table = language_table(trigram_counts(known.select("text", "lang")))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64()))
        for batch in bounded_batches(batches, limit=1_000_000):
            answers = zip(*identify(texts_of(batch), names, shared.value), strict=True)
            fields = [pa.array(list(values), kind) for values, kind in zip(answers, kinds, strict=True)]
            yield pa.record_batch([batch.column("id"), batch.column("held_out"), *fields], names=[id_column, "held_out", "lang_pred", "score", "languages", "parts"])

    rows = docs.select(F.col(id_column).alias("id"), held_out(id_column).alias("held_out"), "text")
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, held_out boolean, {FIELDS}")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that name theirs."""
    return document_languages(read_table(spark, sf_dir, "documents"))
