"""Token counts by a compiled finite-state transducer.

A byte-level BPE vocabulary is compiled, transition by transition as texts need them,
into a deterministic transducer over bytes whose transitions carry the change in the
number of tokens. Texts are cut into chunks of equal length that advance in lockstep.
What a chunk does is a map from the state before it to the state and count after it:
from its first word start on, that map is constant. What precedes it is walked from the
state that the chunk before ends in, so the chunks of one endless word are walked in order,
and it is counted exactly too, without encoding any text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.sources.tables import read_table

CHUNK = 64
MOST_STATES = 70_000
UNKNOWN = 1
NEVER = 1 << 30
LETTER, NUMBER, OTHER, BLANK, SPACE = 1, 2, 3, 4, 5
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


CLASSES = np.zeros(0x110000, np.uint8)
WORDS = ByteLevel(add_prefix_space=False)


def character_classes(points: np.ndarray) -> np.ndarray:
    """Class of each code point as the tokenizer's own word pattern sees it, kept once found."""
    kind = CLASSES[points]
    if (kind == 0).any():
        CLASSES[ord(" ")] = SPACE
        for point in set(points[kind == 0].tolist()) - {ord(" ")}:
            joins = (like for like, sign in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(WORDS.pre_tokenize_str(sign + chr(point))) == 1)
            CLASSES[point] = next(joins, BLANK)
        kind = CLASSES[points]
    return kind


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the tokenizer's words begin, given code points and the begins of texts.

    A word is a contraction's end, or a run of letters, of numbers or of other signs with
    one space before it. White space is a word up to the last character before a word.
    """
    kind = character_classes(points)
    before = np.concatenate([[0], kind[:-1]])
    before[first] = 0
    after = np.concatenate([kind[1:], [0]])
    after[first[first > 0] - 1] = 0
    starts = np.where(kind >= BLANK, (before < BLANK) | ((after > 0) & (after < BLANK)), (before != kind) & (before != SPACE))
    quotes = np.flatnonzero((points == ord("'")) & (before != OTHER) & (before != SPACE))
    text_end = np.append(first, len(points))[np.searchsorted(first, quotes, "right")]
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    for ending in CONTRACTIONS:
        size = 1 + len(ending)
        found = quotes + size <= text_end
        for i, letter in enumerate(ending, 1):
            found &= padded[quotes + i] == ord(letter)
        for i in range(1, size):
            starts[quotes[found] + i] = False
        following = (quotes + size)[found & (quotes + size < text_end)]
        starts[following[kind[following] < BLANK]] = True
    return starts


class Transducer:
    """Next state and change of the token count for every (state, byte) met so far.

    A state stands for all that the bytes of the current word can still change: each
    suffix that a longer token may continue, with the last token before that suffix and
    the difference in tokens counted. State 0 is a word's start; state 1 stands for a
    state not known yet and counts nothing.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        raw = {piece: bytes(symbols[c] for c in piece) for piece in spec["model"]["vocab"] if piece not in special}
        self.vocab = set(raw.values())
        self.ranks = {(raw[a], raw[b]): rank for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.longer: dict[bytes, list[bytes]] = {}
        for token in self.vocab:
            for n in range(len(token)):
                self.longer.setdefault(token[:n], []).append(token)
        self.edge_of: dict[bytes, tuple] = {b"": ((), ())}
        self.forget()

    def forget(self) -> None:
        """Start over with no transitions; they are compiled again when texts need them."""
        start = ((b"", b"", 0),)
        self.states, self.numbers = [start, None], {start: 0}
        self.table = np.full((4096, 256), -1, np.int32)
        self.table[UNKNOWN] = UNKNOWN << 8 | 128
        self.same: dict[tuple[bytes, bytes], bytes | None] = {}
        self.kinds: dict[tuple, bytes] = {}

    def edges(self, token: bytes) -> tuple | None:
        """What a token's right and left end were while it was merged, with the rank that ended each.

        None if the merges don't make this token from its bytes.
        """
        if token not in self.edge_of:
            parts = [token[i : i + 1] for i in range(len(token))]
            right, left = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == NEVER:
                    break
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                if at == 0:
                    left.append((parts[0], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edge_of[token] = ((*right, (token, NEVER)), (*left, (token, NEVER))) if len(parts) == 1 else None
        return self.edge_of[token]

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens can stand side by side: no merge across them comes first."""
        ends, begins = self.edges(left), self.edges(right)
        if ends is None or begins is None:
            return False
        ranks = self.ranks
        for a, a_over in ends[0]:
            for b, b_over in begins[1]:
                rank = ranks.get((a, b), NEVER)
                if rank < a_over and rank <= b_over and rank != NEVER:
                    return False
        return True

    def stand_in(self, last: bytes, suffix: bytes) -> bytes | None:
        """One token for all that allow the same tokens to continue the suffix; None if none can.

        Suffixes with many continuations keep their own last token.
        """
        key = (last, suffix)
        if key not in self.same:
            longer = self.longer.get(suffix, ())
            if len(longer) > 12:
                self.same[key] = last
            else:
                allowed = tuple(token for token in longer if self.adjacent(last, token))
                self.same[key] = self.kinds.setdefault((suffix, allowed), last) if allowed else None
        return self.same[key]

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of one state over one byte."""
        grown = [(suffix + bytes([byte]), last, count) for suffix, last, count in self.states[state]]
        token, change = next((s, n + 1) for s, last, n in grown if s in self.vocab and self.adjacent(last, s))
        kept = [(s, self.stand_in(last, s), n - change) for s, last, n in grown]
        target = (*(x for x in kept if x[1] is not None), (b"", token, 0))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, byte] = number << 8 | change + 128

    def step(self, states: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Packed transitions (next state, change + 128) of many states over a byte each."""
        found = self.table[states, column]
        if len(found) and found.min() < 0:
            for pair in np.unique(states[found < 0].astype(np.int64) << 8 | column[found < 0]).tolist():
                self.compile(pair >> 8, pair & 255)
            found = self.table[states, column]
        return found

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Change of the token count at every byte, for texts laid end to end."""
        if len(self.states) > MOST_STATES:
            self.forget()
        size = -len(data) % CHUNK
        grid = np.concatenate([data, np.zeros(size, np.uint8)]).reshape(-1, CHUNK)
        reset = np.concatenate([starts, np.ones(size, bool)]).reshape(-1, CHUNK)
        out = np.zeros(grid.shape, np.int16)
        columns, resets = np.ascontiguousarray(grid.T), np.ascontiguousarray(reset.T)
        state = np.full(len(grid), UNKNOWN, np.int32)
        for i in range(CHUNK):  # every chunk from its first word start on: a constant map
            state[resets[i]] = 0
            packed = self.step(state, columns[i])
            state, out[:, i] = packed >> 8, (packed & 255) - 128
        head = np.where(reset.any(1), reset.argmax(1), CHUNK)
        todo = np.flatnonzero(head > 0)
        while len(todo):  # the rest of each chunk, from the state that the chunk before it ends in
            ready = todo[state[todo - 1] != UNKNOWN]
            now = state[ready - 1]
            for i in range(int(head[ready].max())):
                lanes = np.flatnonzero(head[ready] > i)
                packed = self.step(now[lanes], grid[ready[lanes], i])
                now[lanes], out[ready[lanes], i] = packed >> 8, (packed & 255) - 128
            open_ended = head[ready] == CHUNK
            state[ready[open_ended]] = now[open_ended]
            todo = np.setdiff1d(todo, ready, assume_unique=True)
        return out.reshape(-1)[: len(data)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; special strings within a text count as one token."""
        parts, owner = [], []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = self.special.split(text) if self.special else [text]
            counts[i] = len(found) - 1
            found = [part for part in found if part]
            parts += found
            owner += [i] * len(found)
        if parts:
            points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
            first = np.cumsum([0, *map(len, parts[:-1])])
            width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            place = np.cumsum(width) - width
            data = np.frombuffer("".join(parts).encode(), np.uint8)
            starts = np.zeros(len(data), bool)
            starts[place[word_starts(points, first)]] = True
            np.add.at(counts, owner, np.add.reduceat(self.changes(data, starts), place[first], dtype=np.int64))
        return counts


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every text, counted with a byte-level BPE vocabulary file.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every worker can read. A
    null text counts as empty and has no tokens; a null id stays null; repeated rows are
    counted each. Other columns are ignored, whatever their names. An empty table gives an
    empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            counts = transducer(tokenizer).count(texts_of(batch))
            yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(counts)], names=[id_column, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
