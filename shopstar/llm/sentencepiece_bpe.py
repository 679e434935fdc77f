"""SentencePiece BPE encoding by a prefix table, and decoding.

Every prefix of a text has one last token in its BPE encoding. A table over the prefixes
holds it: an automaton finds the pieces that end at a place, and the one that can stand
beside the last token before it is the answer. The ids follow from the table backwards,
in time proportional to the text, without a queue of merges.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.sources.tables import read_table

SPACE = "▁"
MOST_UNITS = 250_000


class Known(dict):
    """Answers found so far; a missing one is worked out when first asked for."""

    def __init__(self, work_out):
        self.work_out = work_out

    def __missing__(self, key):
        self[key] = answer = self.work_out(key)
        return answer


@lru_cache(maxsize=2)
def piece_library(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


class PieceEncoder:
    def __init__(self, path: str):
        self.library = library = piece_library(path)
        own = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in own}
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in own}
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.joins = {a + b for piece in self.ids for a, b in zip(piece, piece[1:], strict=False)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.begin, self.end = (array("i", [i]).tobytes() for i in (library.bos_id(), library.eos_id()))
        self.pairs = Known(self.compatible)
        self.units = Known(self.unit_ids)
        self.words = Known(lambda word: self.unit_ids(SPACE + word))

    def merged(self, text: str) -> list[str]:
        """The merges themselves, best score first, for the few characters of a pair."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether the merges leave two pieces as they are when they stand side by side."""
        return self.merged("".join(pair)) == [piece for piece in pair if piece]

    def known_ids(self, run: str) -> list[int]:
        """Ids of a run of characters that the vocabulary holds."""
        pairs = self.pairs
        last = [""] + [None] * len(run)  # of the prefix of each length
        for end, piece in self.automaton.iter(run):
            if last[end + 1] is None and pairs[last[end + 1 - len(piece)], piece]:
                last[end + 1] = piece
        ids, end = [], len(run)
        while end:
            ids.append(self.ids[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def unit_ids(self, unit: str) -> bytes:
        """Ids of a unit, as little-endian 32-bit integers; unknown characters become bytes.

        The unit is cut between characters that no piece holds side by side, so that a
        word and the sign after it are kept apart and the word is found again elsewhere.
        """
        cuts = [i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in self.joins]
        if cuts:
            return b"".join([self.units[unit[i:j]] for i, j in zip([0, *cuts], [*cuts, len(unit)], strict=True)])
        ids = self.known_ids(unit) if unit[0] in self.letters else [self.byte_ids[b] for b in unit.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end included, as little-endian 32-bit integers."""
        for known in (self.units, self.words, self.pairs):
            if len(known) > MOST_UNITS:
                known.clear()
        words = text.replace(SPACE, " ").split(" ") if text else []
        if "" in words:  # spaces in a row can be one piece: they stay with the word after them
            gaps = [i for i, word in enumerate(words) if word or i == len(words) - 1]
            ids = [self.units[SPACE * (i - before) + words[i]] for before, i in zip([-1, *gaps], gaps, strict=False)]
        else:
            ids = map(self.words.__getitem__, words)
        return b"".join([self.begin, *ids, self.end])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` of every text: its piece ids with the begin and end ids around them.

    ``model`` is the path of a SentencePiece BPE model with byte fallback that every worker
    can read. A null text counts as empty (begin and end only); a null id stays null;
    repeated rows are encoded each. Other columns are ignored, whatever their names. An
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            coded = [piece_encoder(model).encode(text) for text in texts_of(batch)]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.record_batch([batch.column("id"), ids], names=[id_column, "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_ids(model: str):
    """A column function from piece ids to the text they stand for."""

    @F.pandas_udf(T.StringType())
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([piece_library(model).decode(row.tolist()) for row in ids], dtype=object)

    return decode


def round_trips(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` of every text, encoded and decoded again by the same task.

    ``ids`` holds the ids of ``encode_texts`` as little-endian 32-bit integers side by side,
    ``decoded`` the text they stand for. Odd rows are treated as there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            coded = [piece_encoder(model).encode(text) for text in texts_of(batch)]
            decoded = [piece_library(model).decode(np.frombuffer(ids, "<i4").tolist()) for ids in coded]
            yield pa.record_batch([batch.column("id"), pa.array(coded, pa.binary()), pa.array(decoded, pa.string())], names=[id_column, "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, ids binary, decoded string")


def document_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and text let two runs be compared."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = round_trips(read_table(spark, sf_dir, "documents"), model)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
