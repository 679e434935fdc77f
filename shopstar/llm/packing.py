"""Packing token sequences into windows of fixed length by minimum bin slack.

Texts are cut into whole windows, then halves, quarters and eighths of a window, then the
rest, so that only the lengths below an eighth differ freely. How many pieces each length
has is a small table, whatever the size of the corpus. On it, a subset-sum over bitsets
finds the lengths that fill a window closest to its capacity, and that pattern is repeated
as often as the pieces allow. Each piece then finds its window from its number among the
pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import bounded_batches
from shopstar.llm.staging import staged
from shopstar.sources.tables import read_table

CAPACITY = 2048
MOST_WORDS = 250_000
WORD_END = "</w>"  # what the vocabulary writes at the end of a word's last token


class WordTokenizer:
    """Ids of texts from a ``tokenizers`` file whose words end at white space.

    The library encodes each distinct word once; texts are put together from the words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}

    @staticmethod
    def plain(word: str) -> bool:
        """Whether a word is a run of letters, which the tokenizer never parts."""
        return word.lower().isalpha() and max(word) < "\u0500"

    def parted(self, word: str) -> tuple[str, str]:
        """A word and the full stop or comma after it, which the tokenizer always parts."""
        return (word[:-1], word[-1]) if word[-1] in ".," and self.plain(word[:-1]) else (word, "")

    def encode_plain(self, words: list[str]) -> list[bytes]:
        """Ids of each run of letters; many are encoded as one text, as each one's last token shows its end."""
        lines = [" ".join(words[at : at + 500]) for at in range(0, len(words), 500)]
        coded = [x.ids for x in self.library.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(coded), np.int32)
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as native 32-bit integers."""
        for known in (self.words, self.stems):
            if len(known) > MOST_WORDS:
                known.clear()
        self.stems[""] = b""
        split = [text.encode().split() for text in texts]
        new = {word: self.parted(word.decode()) for word in set().union(*split).difference(self.words)}
        unknown = list({part for parts in new.values() for part in parts}.difference(self.stems))
        letters = [word for word in unknown if self.plain(word)]
        if letters:
            self.stems.update(zip(letters, self.encode_plain(letters), strict=True))
        others = list(set(unknown).difference(letters))
        for at in range(0, len(others), 10_000):
            part = others[at : at + 10_000]
            coded = self.library.encode_batch_fast(part, add_special_tokens=False)
            self.stems.update((word, array("i", x.ids).tobytes()) for word, x in zip(part, coded, strict=True))
        self.words.update((word, self.stems[stem] + self.stems[end]) for word, (stem, end) in new.items())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cuts(length: int, capacity: int) -> list[int]:
    """Lengths of a text's pieces: whole windows, then at most a half, a quarter, an eighth and the rest."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    for part in (capacity // 2, capacity // 4, capacity // 8):
        if part and rest >= part:
            pieces.append(part)
            rest -= part
    return pieces + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, start, length, ids, ids_crc32, doc_tokens)``: the tokens of every text, cut for packing.

    Each text's ids are followed by ``end_id``; a null text counts as empty and gives that
    id alone. ``start`` counts the text's ids before the piece; ``ids_crc32`` is the checksum
    of its ids as little-endian 32-bit integers. A null id stays null and repeated rows are
    cut each. Other columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = array("i", [end_id]).tobytes()
        for batch in bounded_batches(batches, limit=1_000_000):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            coded = [ids + end for ids in word_tokenizer(tokenizer).encode(texts)]
            totals = [len(ids) // 4 for ids in coded]
            lengths = [cuts(total, capacity) for total in totals]
            owner = np.repeat(np.arange(len(coded)), [len(x) for x in lengths])
            flat = np.concatenate(lengths)
            ends = np.cumsum(flat)
            total = np.array(totals, np.int64)
            starts = ends - flat - (np.cumsum(total) - total)[owner]
            data = np.frombuffer(b"".join(coded), "<i4")
            sums = [crc32(data[end - size : end]) for size, end in zip(flat.tolist(), ends.tolist(), strict=True)]
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(data))
            fields = [pa.array(starts, pa.int64()), pa.array(flat, pa.int64()), ids, pa.array(sums, pa.int64()), pa.array(total[owner])]
            yield pa.record_batch([batch.column("id").take(pa.array(owner)), *fields], names=[id_column, "start", "length", "ids", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the longest among them, whose sum comes closest to the capacity."""
    longest = max(counts)
    reach, steps = 1 << longest, []
    mask = (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        size = 1
        while left > 0:  # powers of two of a length reach every number of it
            size = min(size, left)
            steps.append((length, size, reach))
            reach |= reach << length * size & mask
            left, size = left - size, size * 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, size, before in reversed(steps):
        if not before >> total & 1:
            total -= length * size
            chosen[length] = chosen.get(length, 0) + size
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows ``(length, first, last, each, window, offset)`` of the packing.

    Pieces number ``first`` to ``last`` of a length lie in windows from ``window`` on, ``each``
    in a window, side by side from ``offset``. A pattern is repeated until one of its lengths
    runs short, so there are no more patterns than about the capacity, whatever the counts.
    """
    left, used, window, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        pattern = fullest(left, capacity)
        times = min(left[length] // n for length, n in pattern.items())
        offset = 0
        for length, n in pattern.items():
            rows.append((length, used[length], used[length] + times * n - 1, n, window, offset))
            used[length] += times * n
            left[length] -= times * n
            offset += n * length
            if not left[length]:
                del left[length]
        window += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to the capacity.

    Pieces of one sequence lie side by side from offset 0. Ties and repeated rows each get
    a place of their own; an empty table gives an empty result. The pieces are staged first,
    so that their numbers stay the same if a task runs again.
    """
    spark = pieces.sparkSession
    dealt = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = staged(pieces.withColumn("_order", F.xxhash64(*pieces.columns, F.monotonically_increasing_id())))
    rows = rows.withColumn("_share", F.pmod("_order", F.lit(dealt)))
    shares = rows.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    first = shares.select(F.col("length").alias("_length"), F.col("_share").alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["n"] for row in shares.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # one row per length
    plan = spark.createDataFrame(packing_plan(counts, capacity), "_size long, _first long, _last long, _each long, _window long, _offset long")
    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("_order")) - 1
    numbered = rows.withColumn("_own", own).join(first, (F.col("length") == F.col("_length")) & (F.col("_share") == F.col("_part"))).withColumn("_number", F.col("_before") + F.col("_own"))
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("_size")) & F.col("_number").between(F.col("_first"), F.col("_last")))
    nth = F.col("_number") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_window") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of the documents lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.drop("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, sf_dir, "documents")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
