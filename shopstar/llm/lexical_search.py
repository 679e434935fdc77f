"""Ranked lexical search: the best documents for each of many queries, by dense matrix products.

A document's score for a query is the sum, over the query's terms, of a term weight (rare
terms weigh more) times the term's impact in the document (it grows with the occurrences and
falls with the document's length). Weights and impacts are whole numbers. Queries are laid
out in tiles of a few columns over the terms that these columns use, documents in tiles of a
few hundred rows over the same terms, and one floating-point product scores a tile pair. No
column can reach 2^53, so every sum is exact, and equal scores are truly equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.llm.staging import staged
from shopstar.sources.tables import read_table

#: Queries are answered in blocks of about so many bytes of text; the documents are read once for each.
BLOCK_BYTES = 4_000_000
#: Query columns and document rows of a tile.
TILE_COLUMNS, TILE_ROWS = 64, 512
#: Term occurrences in a column: times the largest weight (43,700) and impact (10^6) they stay below 2^53.
MOST_OCCURRENCES = 200_000
PIECE_BYTES = 4_000_000

#: Terms are runs of digits, letters and everything outside ASCII; only A-Z are put in lower case.
BREAKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
CAPITALS = bytes(range(0x41, 0x5B))
FOLDED = bytes.maketrans(BREAKS + CAPITALS, b" " * len(BREAKS) + CAPITALS.lower())


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded piece at a time."""
    data = text.encode().translate(FOLDED)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES) if len(data) - start > PIECE_BYTES else -1
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def query_blocks(items: DataFrame, item_column: str) -> Iterator[list[tuple]]:
    """``(id, text)`` of all queries in blocks of bounded size; texts under one id are put together."""
    texts = items.groupBy(F.col(item_column).alias("id")).agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    block, held = [], 0
    for row in texts.toLocalIterator():
        if held > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((row["id"], row["text"]))
        held += len(row["text"])
    if block:
        yield block


def query_columns(texts: list[str]) -> tuple[dict[bytes, int], list[tuple[int, Counter]]]:
    """Numbers of all terms, and ``(query, occurrences of each term)`` columns; a huge query has several."""
    numbers: dict[bytes, int] = {}
    columns = []
    for query, text in enumerate(texts):
        for piece in terms(text):
            found = [numbers.setdefault(term, len(numbers)) for term in piece]
            columns += [(query, Counter(found[i : i + MOST_OCCURRENCES])) for i in range(0, len(found), MOST_OCCURRENCES)]
    return numbers, columns


def term_counts(docs: DataFrame, numbers: dict[bytes, int], id_column: str) -> DataFrame:
    """Per document its id, its number of terms, and which query terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in bounded_batches(batches):
            totals, held, often = [], [], []
            for text in texts_of(batch):
                total, counts = 0, Counter()
                for piece in terms(text):
                    total += len(piece)
                    counts.update(map(number, piece))
                counts.pop(None, None)
                totals.append(total)
                held.append(np.fromiter(counts.keys(), np.int32, len(counts)).tobytes())
                often.append(np.fromiter(counts.values(), np.int32, len(counts)).tobytes())
            yield pa.record_batch([batch.column("id"), pa.array(totals, pa.int64()), pa.array(held, pa.binary()), pa.array(often, pa.binary())], names=["id", "total", "held", "often"])

    return docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(run, "id long, total long, held binary, often binary")


def documents_with(counts: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each of the ``size`` query terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.column("held").to_pylist()), np.int32), minlength=size)
        yield pa.record_batch([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["term", "n"])

    result = np.zeros(size, np.int64)
    rows = counts.select("held").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    result[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return result


def tiles(columns: list[tuple[int, Counter]], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(query of each column, terms, weight of each term in each column)`` for every tile.

    All columns of a query lie in one tile.
    """
    parts: list[list[tuple[int, Counter]]] = [[]]
    for column in columns:
        if len(parts[-1]) >= TILE_COLUMNS and parts[-1][-1][0] != column[0]:
            parts.append([])
        parts[-1].append(column)
    result = []
    for part in filter(None, parts):
        used = np.unique(np.fromiter((term for _, counts in part for term in counts), np.int64))
        matrix = np.zeros((len(used), len(part)))
        for column, (_, counts) in enumerate(part):
            own = np.fromiter(counts.keys(), np.int64, len(counts))
            matrix[np.searchsorted(used, own), column] = weights[own] * np.fromiter(counts.values(), np.int64, len(counts))
        result.append((np.array([query for query, _ in part]), used, matrix))
    return result


def best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` best rows of each query: highest score, then smallest document id."""
    order = np.lexsort((doc, -score, query))
    starts = np.flatnonzero(np.append(True, np.diff(query[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < top]


def tile_scores(counts: DataFrame, n_docs: int, n_terms: int, size: int, table: list, queries: int, top: int) -> DataFrame:
    """``(query, doc, score)``: each task's best documents of every query."""
    shared = counts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        least = np.ones(queries, np.int64)  # a score below its query's cannot be among the best
        place = np.full(size, -1)
        for batch in batches:
            for first in range(0, len(batch), TILE_ROWS):
                rows = batch.slice(first, TILE_ROWS)
                ids = rows.column("id").to_numpy()
                held, often = (rows.column(name).to_pylist() for name in ("held", "often"))
                owner = np.repeat(np.arange(len(rows)), [len(part) // 4 for part in held])
                term = np.frombuffer(b"".join(held), np.int32)
                times = np.frombuffer(b"".join(often), np.int32).astype(np.int64)
                length = np.array([25 + 75 * n * n_docs // max(n_terms, 1) for n in rows.column("total").to_pylist()], np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[owner])
                found = [kept]
                for query, used, matrix in shared.value:
                    place[used] = np.arange(len(used))
                    inside = place[term] >= 0
                    dense = np.zeros((len(rows), len(used)))
                    dense[owner[inside], place[term[inside]]] = impact[inside]
                    place[used] = -1
                    starts = np.flatnonzero(np.append(True, np.diff(query) != 0))
                    scores = np.add.reduceat((dense @ matrix).astype(np.int64), starts, axis=1)
                    query = query[starts]
                    doc, column = np.nonzero(scores >= least[query])
                    found.append(np.stack([query[column], ids[doc], scores[doc, column]]))
                kept = np.concatenate(found, axis=1)
                kept = kept[:, best(*kept, top)]
                full = np.bincount(kept[0], minlength=queries) >= top
                lowest = np.full(queries, np.iinfo(np.int64).max)
                np.minimum.at(lowest, kept[0], kept[2])
                least[full] = lowest[full]
        yield pa.record_batch([pa.array(row) for row in kept], names=["query", "doc", "score"])

    return counts.where("id is not null").mapInArrow(run, "query long, doc long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """``(item, rank, id, score)``: the ``top`` best documents of each item, with scores above 0.

    ``docs`` has an integer id and ``text``, ``items`` an id and ``text``. Equal scores rank by
    ascending id. A null text has no terms; an item without terms, or none of whose terms is in
    any document, gets no row. Repeated items count once, and repeated documents are ranked
    each. A document without an id counts in the statistics but is not ranked. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    item_type = items.schema[item_column].dataType.simpleString()
    result = spark.createDataFrame([], f"`{item_column}` {item_type}, rank int, `{id_column}` long, score long")
    for block in query_blocks(items, item_column):
        numbers, columns = query_columns([text for _, text in block])
        if not columns:
            continue
        counts = staged(term_counts(docs, numbers, id_column))
        n_docs, n_terms = counts.agg(F.count(F.when(F.col("total") > 0, 1)), F.coalesce(F.sum("total"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in documents_with(counts, len(numbers)).tolist()])
        scores = tile_scores(counts, n_docs, n_terms, len(numbers), tiles(columns, weights), len(block), top)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
        ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(block)], f"query long, item {item_type}")
        result = result.union(ranked.join(names, "query").select("item", "rank", "doc", "score"))
    return result


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find items that leaked into the corpus."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
