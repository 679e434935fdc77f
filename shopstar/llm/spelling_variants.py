"""Spelling variants: words one letter apart, and the frequent form that each goes back to.

The words of a bucket are held as a bit-sliced index: for every position and letter, one bit
per word that has this letter there. Reading a word letter by letter, a few bitwise operations
keep track of all words that agree with it so far and of all that are one error away, whether
a letter was replaced, added or left out; letters after an added or missing one are looked up
one position further or nearer.

Two words that are one letter apart share their first or their last half, so each word goes to
the buckets of its halves only. The work grows with the vocabulary, not with its square.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.llm.components import in_block_pairs
from shopstar.llm.staging import staged

WORD = re.compile("[A-Za-zÀ-ÿ]+")
CAPITALS = bytes(range(0x41, 0x5B))
LOWER = bytes.maketrans(CAPITALS, CAPITALS.lower())
#: A bucket's index holds about so many words at most, and fewer if they are long.
BLOCK_WORDS, BLOCK_LETTERS = 8192, 1 << 20
#: A task hands on its counts when it holds so many different words.
WORDS_HELD = 300_000
#: Words that are looked up at once.
TOGETHER = 64


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: letter runs of all whole texts, A-Z in lower case, that are long and frequent enough."""

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        found = [word for word in counts if len(word) >= min_length]
        return pa.record_batch([pa.array(found, pa.string()), pa.array([counts[word] for word in found], pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in bounded_batches(batches):
            for text in texts_of(batch):
                counts.update(WORD.findall(text.encode().translate(LOWER).decode()))
            if len(counts) > WORDS_HELD:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def half_buckets(words: DataFrame) -> DataFrame:
    """Each word in the buckets of its first and last half, as the shorter and as the longer of a pair.

    ``short`` is the length of a pair's shorter word, by which both words are cut. A bucket
    that many words share is dealt out in pairs of blocks.
    """
    length = F.char_length("word")
    block = F.least(F.lit(BLOCK_WORDS), F.greatest(F.lit(64), F.expr(f"{BLOCK_LETTERS} div short")))
    sizes = words.groupBy(length.alias("short")).agg(F.count("*").alias("alike"))
    rows = words.withColumn("short", F.explode(F.array(length, length - 1))).join(sizes, "short")
    half = F.expr("short div 2").cast("int")
    parts = F.array(F.struct(F.lit(True).alias("first"), F.left("word", half).alias("part")), F.struct(F.lit(False).alias("first"), F.right("word", F.col("short") - half).alias("part")))
    rows = rows.withColumn("half", F.explode(parts)).select("word", "n", "short", "half.first", F.pmod(F.xxhash64("half.part"), F.ceil(F.col("alike") / block)).alias("slot"))
    bucket = ["short", "first", "slot"]
    members = rows.join(rows.groupBy(*bucket).agg(F.count("*").alias("size")), bucket).withColumn("bucket", F.struct(*bucket))
    return in_block_pairs(members, "word", block)


def bit_index(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``position << 32 | letter`` codes, and for each the bits of the words with that letter there; a last row is empty."""
    codes, row = np.unique(np.arange(letters.shape[1], dtype=np.uint64) << np.uint64(32) | letters, return_inverse=True)
    width = -(-len(letters) // 64)
    word = np.arange(len(letters))[:, None]
    bits = np.zeros((len(codes) + 1) * width, np.uint64)
    np.add.at(bits, (row.reshape(letters.shape) * width + word // 64).ravel(), np.broadcast_to(np.uint64(1) << (word % 64).astype(np.uint64), letters.shape).ravel())
    return codes, bits.reshape(-1, width)


def index_rows(codes: np.ndarray, letters: np.ndarray, shift: int) -> np.ndarray:
    """Index rows of each word's letters, ``shift`` positions further; the empty row where no word has that."""
    wanted = (np.arange(letters.shape[1]) + shift).astype(np.uint64) << np.uint64(32) | letters
    row = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return np.where(codes[row] == wanted, row, len(codes))


def packed(flags: np.ndarray) -> np.ndarray:
    """One bit per word in 64-bit groups."""
    full = np.zeros(-(-len(flags) // 64) * 64, np.uint8)
    full[: len(flags)] = flags
    return np.packbits(full, bitorder="little").view(np.uint64)


def near_pairs(words: list[str], short: int, first: bool, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(word, near word)`` of which the shorter has ``short`` letters; all words have that many or one more.

    With ``first``, the pairs that share their first half, otherwise the others. If there are
    two blocks of words, only pairs across them count.
    """
    length = np.array(list(map(len, words)))
    letters = np.frombuffer("".join(word.ljust(short + 1, "\0") for word in words).encode("utf-32-le"), "<u4").reshape(len(words), short + 1).astype(np.uint64)
    codes, bits = bit_index(letters)
    is_short, is_long = packed(length == short), packed(length == short + 1)
    blocks = np.unique(own)
    others = {block: packed((own != block) | (len(blocks) == 1)) for block in blocks}
    for size in (short, short + 1):
        asked = np.flatnonzero(length == size)
        for start in range(0, len(asked), TOGETHER):
            part = asked[start : start + TOGETHER]
            given = letters[part, :size]
            here, further, nearer = (index_rows(codes, given, shift) for shift in (0, 1, -1))
            right = np.broadcast_to(is_short | is_long, (len(part), bits.shape[1])).copy()
            replaced, added, missing = (np.zeros_like(right) for _ in range(3))
            for i in range(size):
                if i == short // 2:
                    same_half = right.copy()
                now = bits[here[:, i]]
                if size == short:
                    added = (added | right) & bits[further[:, i]]
                    replaced = replaced & now | right & ~now
                else:
                    missing = missing & bits[nearer[:, i]] | right
                right &= now
            near = (replaced & is_short | (added | right) & is_long) if size == short else missing & is_short
            near &= (same_half if first else ~same_half) & np.stack([others[block] for block in own[part]])
            row, group = np.nonzero(near)
            place, bit = np.nonzero(np.unpackbits(near[row, group].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield part[row[place]], group[place] * 64 + bit


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` of words with a word one letter apart: how many, and the most frequent."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(np.array(table["word"].to_pylist(), object), kind="stable")
        table = table.take(pa.array(order))
        names, counts = table["word"].to_pylist(), table["n"].to_numpy()
        pairs = list(near_pairs(names, table["short"][0].as_py(), table["first"][0].as_py(), table["own"].to_numpy()))
        word, near = (np.concatenate([pair[side] for pair in pairs]).astype(np.int64) for side in (0, 1))
        order = np.lexsort((near, -counts[near], word))
        word, at, n_near = np.unique(word[order], return_index=True, return_counts=True)
        near = near[order][at]
        return pa.table({"word": table["word"].take(pa.array(word)), "n_near": n_near, "near": table["word"].take(pa.array(near)), "near_n": counts[near]})

    found = half_buckets(words).groupBy("bucket", "left", "right").applyInArrow(run, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of forms end. Each round halves the steps that are left."""
    tops = staged(forms.select("word", F.col("form").alias("root")))
    while True:
        above = tops.select(F.col("word").alias("root"), F.col("root").alias("top"))
        joined = staged(tops.join(above, "root", "left").select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
        tops = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return tops


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of the words in the texts of ``docs``.

    Words have ``min_length`` letters and ``min_count`` occurrences at least. ``form`` is the
    most frequent word one letter apart (of equals the smallest in code-point order) if it is
    ``times`` times as frequent as the word, else null; ``root`` is the last form of that form,
    or the word itself. Null and empty texts have no words; repeated rows count each; other
    columns are ignored.
    """
    words = staged(word_counts(docs, min_length, min_count))
    near = staged(near_words(words))
    forms = staged(words.join(near, "word").where(F.col("near_n") >= times * F.col("n")).select("word", F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    rows = words.join(near.select("word", "n_near"), "word", "left").join(forms.join(last_forms(forms), "word"), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
