"""Removal of passages that a document with a smaller id holds too, by sorting suffixes in buckets.

A passage is any string of 50 bytes. Every 50-byte suffix start belongs to the bucket of the
smallest hash among the 16-byte strings inside it, so equal passages meet in one bucket, and
neighbouring starts mostly stay together as one run of text. First only these hashes are
compared between parts of the corpus; then the runs whose hash occurs in several documents are
sent to their buckets, and one bucket at a time is sorted in memory. Suffixes that tie in their
first and last bytes are told apart by the ranks of a difference cover: of any two positions,
both reach positions of the cover by some same step below seven, and the strings that begin
there have been ranked before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.shingles import FACTOR, mixed
from shopstar.sources.tables import read_table

PASSAGE, ANCHOR = 50, 16
#: Texts are walked in pieces of so many bytes.
PIECE = 120_000
#: About so many bytes of text lie in a part of the corpus, in a bucket of hashes and in one of suffixes.
PART_BYTES, HASH_BYTES, SUFFIX_BYTES = 4_000_000, 64_000_000, 2_000_000
PERIOD, COVER = 7, (1, 2, 4)
LAST_ID = np.iinfo(np.int64).max


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    words = np.empty(len(data) // 8 * 8 + 8, np.uint64)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    for shift in range(8):
        words[shift::8] = padded[shift : shift + len(words)].view(np.uint64)
    return words[: len(data)]


def text_pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts end to end in bounded blocks: ``(bytes, text number, offset in the text, start)`` of each piece.

    Pieces of a long text overlap, so that every passage lies within exactly one as a start.
    """
    block, held = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - PASSAGE + 1, 0), PIECE):
            piece = text[offset : offset + PIECE + PASSAGE - 1]
            block.append((number, offset, piece))
            held += len(piece)
            if held >= PIECE:
                yield joined(block)
                block, held = [], 0
    if block:
        yield joined(block)


def joined(block: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(piece) for *_, piece in block])
    return np.frombuffer(b"".join(piece for *_, piece in block), np.uint8), np.array([n for n, *_ in block]), np.array([o for _, o, _ in block]), np.cumsum(sizes) - sizes


def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first passage, passages, hash)`` of the runs of passages with the same smallest hash."""
    words = byte_words(data)
    size = len(data) - PASSAGE + 1
    hashes = mixed(mixed(words[: len(data) - ANCHOR + 1]) * FACTOR + words[8 : len(data) - ANCHOR + 9])
    span, least, width = 1, hashes, PASSAGE - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:size], least[width - span : width - span + size])
    ends = np.append(starts[1:], len(data))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends - PASSAGE + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:size] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return first, stop - first + 1, least[first]


class Runs:
    """The runs of all texts of a part: where they lie, their hash, and a checksum of their bytes."""

    def __init__(self, texts: list[bytes]):
        found = []
        for data, number, offset, starts in text_pieces(texts):
            first, count, hashes = runs(data, starts)
            piece = np.searchsorted(starts, first, side="right") - 1
            sums = mixed(count.astype(np.uint64) * FACTOR + hashes)
            words = byte_words(data)
            for place in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
                sums = mixed(sums * FACTOR + words[first + place])
                sums = mixed(sums * FACTOR + words[first + count - 1 + place])
            found.append((number[piece], first - starts[piece] + offset[piece], count, hashes, sums))
        self.text, self.start, self.count, self.hash, self.sum = (np.concatenate(c) if found else np.zeros(0, t) for c, t in zip(zip(*found) if found else [()] * 5, (int, int, int, np.uint64, np.uint64), strict=True))

    def repeated(self, order: np.ndarray) -> np.ndarray:
        """Runs that an earlier text of the part holds byte for byte; ``order`` ranks the texts."""
        by = np.lexsort((order[self.text], self.sum))
        same = np.append(False, self.sum[by][1:] == self.sum[by][:-1]) & (self.count[by] <= PASSAGE)  # the checksum reads all bytes of these
        group = np.flatnonzero(~same)
        least = np.repeat(order[self.text[by[group]]], np.diff(np.append(group, len(by))))
        result = np.zeros(len(by), bool)
        result[by] = same & (least < order[self.text[by]])
        return result


def combined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    return np.unique(high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64), return_inverse=True)[1]


def cover_ranks(words: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Ranks of the 42 bytes that begin at each position of the cover within the passages, in order of position."""
    places = (np.arange(-(-len(words) // PERIOD))[:, None] * PERIOD + np.array(COVER)).ravel()
    depth = np.zeros(len(words) + PERIOD + 1, np.int32)
    np.add.at(depth, passages, 1)
    np.add.at(depth, passages + PASSAGE - 1, -1)
    used = np.flatnonzero(np.cumsum(depth)[places] > 0)
    ranks = np.zeros(len(places) + 2 * len(COVER), np.int64)
    ranks[used] = np.unique(words[np.minimum(places[used], len(words) - 1)] & np.uint64((1 << 56) - 1), return_inverse=True)[1]
    for periods in (1, 2, 2):  # 7 bytes become 14, 28 and 42
        ranks[used] = combined(ranks[used], ranks[used + periods * len(COVER)])
    return ranks


def least_holder(words: np.ndarray, passages: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each passage start the smallest ``doc`` among equal passages."""
    tie = np.unique(mixed(words[passages]) * FACTOR + words[passages + PASSAGE - 8], return_inverse=True)[1]
    low, high = np.full(len(tie), LAST_ID), np.full(len(tie), -LAST_ID)
    np.minimum.at(low, tie, doc)
    np.maximum.at(high, tie, doc)
    least = doc.copy()
    tied = np.flatnonzero(low[tie] < high[tie])
    if not len(tied):
        return least
    ranks = cover_ranks(words, passages[tied])
    column = np.full(PERIOD, -1)
    column[list(COVER)] = range(len(COVER))
    for step in range(PERIOD):
        place = passages[tied] + step
        inside = column[place % PERIOD] >= 0
        ours, place = tied[inside], place[inside]
        group = combined(tie[ours], ranks[place // PERIOD * len(COVER) + column[place % PERIOD]])
        held = np.full(len(group), LAST_ID)
        np.minimum.at(held, group, doc[ours])
        least[ours] = np.minimum(least[ours], held[group])
    return least


def texts_of_part(table: pa.Table) -> tuple[pa.Array, list[bytes], np.ndarray]:
    """Ids and texts of a part, always in one order, and the ids by which documents may keep a passage: null last."""
    table = table.sort_by([("id", "ascending"), ("sign", "ascending")])
    return table["id"], [(text or "").encode() for text in table["text"].to_pylist()], table["id"].fill_null(LAST_ID).to_numpy()


def short_hashes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket number above 32 bits of each hash: enough to tell the hashes of a bucket apart, but for one in a thousand."""
    return hashes % np.uint64(buckets) << np.uint64(32) | hashes >> np.uint64(32)


def blobs(table: dict[str, np.ndarray], rows: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, dict[str, bytes]]]:
    """The given rows of several columns as one binary value per column for each group."""
    by = rows[np.argsort(group[rows], kind="stable")]
    for part in np.split(by, np.flatnonzero(np.diff(group[by])) + 1) if len(by) else []:
        yield int(group[part[0]]), {name: column[part].tobytes() for name, column in table.items()}


def run_hashes(buckets: int):
    """Per part and bucket, the different hashes of the part's runs."""

    def run(table: pa.Table) -> pa.Table:
        hashes = np.unique(short_hashes(Runs(texts_of_part(table)[1]).hash, buckets))
        rows = [(bucket, blob["hash"]) for bucket, blob in blobs({"hash": hashes.astype(np.uint32)}, np.arange(len(hashes)), (hashes >> np.uint64(32)).astype(int))]
        part = table["part"][0].as_py()
        return pa.table({"bucket": pa.array([bucket for bucket, _ in rows], pa.int64()), "part": pa.array([part] * len(rows), pa.int64()), "hashes": pa.array([blob for _, blob in rows], pa.binary())})

    return run


def shared_hashes(table: pa.Table) -> pa.Table:
    """The hashes of a bucket that several parts hold, for each of these parts."""
    lists = [np.frombuffer(blob, np.uint32) for blob in table["hashes"].to_pylist()]
    found, counts = np.unique(np.concatenate(lists), return_counts=True)
    several = counts > 1
    shared = [part[several[np.searchsorted(found, part)]].tobytes() for part in lists]
    return pa.table({"part": table["part"], "slot": table["bucket"], "hashes": pa.array(shared, pa.binary())})


def suffix_rows(buckets: int, hash_buckets: int):
    """Per part and bucket, the text of the runs that other documents may hold, with the place of each."""

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        _, texts, order = texts_of_part(table)
        found = Runs(texts)
        names = ("text", "start", "count", "doc")
        rows = []
        if len(found.text):
            slots, lists = shared["slot"].to_pylist(), shared["hashes"].to_pylist()
            outside = [np.frombuffer(blob, np.uint32).astype(np.uint64) | np.uint64(slot << 32) for slot, blob in zip(slots, lists, strict=True)]
            own = short_hashes(found.hash, hash_buckets)
            hashes, times = np.unique(own, return_counts=True)
            wanted = np.isin(own, np.concatenate([*outside, hashes[times > 1]])) & ~found.repeated(order)
            columns = {"text": found.text, "start": found.start, "count": found.count, "doc": order[found.text]}
            for bucket, blob in blobs(columns, np.flatnonzero(wanted), (mixed(found.hash) % np.uint64(buckets)).astype(int)):
                places = (np.frombuffer(blob[name], np.int64).tolist() for name in names[:3])
                data = b"".join(texts[text][start : start + count + PASSAGE - 1] for text, start, count in zip(*places, strict=True))
                rows.append((bucket, *(zstandard.compress(value, 1) for value in (data, *(blob[name] for name in names)))))
        part = table["part"][0].as_py() if rows else None
        columns = list(zip(*rows, strict=True)) or [()] * 6
        return pa.table([pa.array(columns[0], pa.int64()), pa.array([part] * len(rows), pa.int64()), *(pa.array(column, pa.binary()) for column in columns[1:])], names=["bucket", "part", "data", *names])

    return run


def later_passages(table: pa.Table) -> pa.Table:
    """Sort the suffixes of a bucket: per part, the passages that a document with a smaller id holds, as spans of text."""
    plain = {name: [zstandard.decompress(blob) for blob in table[name].to_pylist()] for name in ("data", "text", "start", "count", "doc")}
    parts = np.repeat(table["part"].to_numpy(), [len(blob) // 8 for blob in plain["count"]])
    text, start, count, doc = (np.frombuffer(b"".join(plain[name]), np.int64) for name in ("text", "start", "count", "doc"))
    ends = np.cumsum(count + PASSAGE - 1).tolist()
    data = b"".join(plain["data"])
    pieces = [data[begin:end] for begin, end in zip([0, *ends], ends, strict=False)]
    holder: dict[bytes, int] = {}
    again = np.zeros(len(count), bool)  # an earlier document holds the whole run: nothing to sort
    for run in np.argsort(doc, kind="stable").tolist():
        again[run] = doc[holder.setdefault(pieces[run], run)] < doc[run]
    rest = np.flatnonzero(~again)
    begins = np.zeros(len(count), np.int64)
    begins[rest] = np.cumsum(count[rest] + PASSAGE - 1) - (count[rest] + PASSAGE - 1)
    owner = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    later = again[owner]
    sorted_ones = np.flatnonzero(~later)
    if len(sorted_ones):
        ours = owner[sorted_ones]
        words = byte_words(np.frombuffer(b"".join(pieces[run] for run in rest.tolist()), np.uint8))
        later[sorted_ones] = least_holder(words, begins[ours] + step[sorted_ones], doc[ours]) < doc[ours]
    edge = np.diff(np.concatenate([[False], later, [False]]).astype(np.int8))
    split = np.append(False, owner[1:] != owner[:-1])  # a span lies within one run
    first = np.flatnonzero((edge[:-1] == 1) | (split & later))
    last = np.flatnonzero((edge[1:] == -1) | (np.append(split[1:], True) & later))
    spans = {"text": text[owner[first]], "start": start[owner[first]] + step[first], "end": start[owner[last]] + step[last] + PASSAGE}
    rows = list(blobs(spans, np.arange(len(first)), parts[owner[first]]))
    return pa.table({"part": pa.array([part for part, _ in rows], pa.int64()), **{name: pa.array([blob[name] for _, blob in rows], pa.binary()) for name in spans}})


def without_spans(table: pa.Table, spans: pa.Table) -> pa.Table:
    """Each text of a part without its removed bytes, with their number and that of the gaps."""
    ids, texts, order = texts_of_part(table)
    text, start, end = (np.frombuffer(b"".join(spans[name].to_pylist()), np.int64) for name in ("text", "start", "end"))
    found = Runs(texts)
    again = found.repeated(order) if len(found.text) else np.zeros(0, bool)
    text, start, end = (np.concatenate(pair) for pair in ((text, found.text[again]), (start, found.start[again]), (end, (found.start + found.count + PASSAGE - 1)[again])))
    by = np.argsort(text, kind="stable")
    start, end = start[by], end[by]
    bounds = np.searchsorted(text[by], np.arange(len(texts) + 1))
    removed, gaps, kept = [], [], []
    for number, data in enumerate(texts):
        own = slice(bounds[number], bounds[number + 1])
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, start[own], 1)
        np.add.at(depth, end[own], -1)
        gone = np.cumsum(depth)[:-1] > 0
        removed.append(int(gone.sum()))
        gaps.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
        kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
    return pa.table({"id": ids, "n_bytes": pa.array(list(map(len, texts)), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(gaps, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: every text without what smaller ids hold.

    Each byte that lies in a passage which also begins in a document with a smaller id is
    removed; ``kept`` has the other bytes, which need not be whole characters. ``docs`` has an
    integer id and ``text``. Null and short texts lose nothing; of rows with one id neither
    yields to the other; rows without an id yield to all others. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, hash_buckets, buckets = (size // most + 1 for most in (PART_BYTES, HASH_BYTES, SUFFIX_BYTES))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text", F.xxhash64("text").alias("sign"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "sign"), F.lit(parts)))
    by_part = rows.groupBy("part")
    hashes = by_part.applyInArrow(run_hashes(hash_buckets), "bucket long, part long, hashes binary")
    shared = hashes.groupBy("bucket").applyInArrow(shared_hashes, "part long, slot long, hashes binary")
    suffixes = by_part.cogroup(shared.groupBy("part")).applyInArrow(suffix_rows(buckets, hash_buckets), "bucket long, part long, data binary, text binary, start binary, count binary, doc binary")
    spans = suffixes.groupBy("bucket").applyInArrow(later_passages, "part long, text binary, start binary, end binary")
    result = by_part.cogroup(spans.groupBy("part")).applyInArrow(without_spans, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages take from every document, with a digest of what is left."""
    kept = without_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
