"""Piece ids, token counts and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopstar.llm.packing import fullest, pack, packing_plan, token_pieces, word_tokenizer
from shopstar.llm.sentencepiece_bpe import decode_ids, encode_texts, piece_encoder, round_trips
from shopstar.llm.token_counts import count_tokens, transducer

TEXTS = st.text(st.one_of(st.sampled_from("abtehs '.,\n\t1"), st.characters(exclude_categories=["Cs"])), max_size=80)


def test_piece_ids_equal_the_library(odd_documents, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    coded = encode_texts(odd_documents, model).withColumn("back", decode_ids(model)("ids"))
    got = [(row["doc_id"], row["ids"], row["back"]) for row in coded.collect()]
    expected = []
    for row in odd_documents.collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        expected.append((row["doc_id"], ids, library.decode(ids)))
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(got, key=order) == sorted(expected, key=order)
    again = [(row["doc_id"], np.frombuffer(row["ids"], "<i4").tolist(), row["decoded"]) for row in round_trips(odd_documents, model).collect()]
    assert sorted(again, key=order) == sorted(expected, key=order)


def test_token_counts_equal_the_library(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = sorted((row["doc_id"] or -1, row["n_bytes"], row["n_tokens"]) for row in count_tokens(odd_documents, path).collect())
    texts = [(row["doc_id"] or -1, row["text"] or "") for row in odd_documents.collect()]
    assert got == sorted((i, len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)) for i, text in texts)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_any_text_is_encoded_as_the_libraries_do(tokenizer_dir, text):
    pieces = piece_encoder(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    assert np.frombuffer(pieces.encode(text), np.int32).tolist() == pieces.library.encode(text, add_bos=True, add_eos=True)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert transducer(path).count([text, "x", text])[2] == len(tokenizer(path).encode(text, add_special_tokens=False).ids)
    words = word_tokenizer(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    assert np.frombuffer(words.encode([text])[0], np.int32).tolist() == words.library.encode(text, add_special_tokens=False).ids


def tokenizer(path: str, known: dict = {}) -> Tokenizer:
    if path not in known:
        known[path] = Tokenizer.from_file(path)
    return known[path]


def test_packed_pieces_hold_every_id_once(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    documents = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = pack(token_pieces(documents, path, capacity=256), capacity=256).collect()
    texts, windows = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["ids"]) == row["length"]
        assert row["ids_crc32"] == crc32(np.array(row["ids"], "<u4").tobytes())
        texts[row["doc_id"]].append((row["start"], row["ids"]))
        windows[row["sequence_id"]].append((row["offset"], row["length"]))
    for row in documents.collect():
        ids = [i for _, part in sorted(texts[row["doc_id"]]) for i in part]
        assert ids == [*tokenizer(path).encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert [start for start, _ in sorted(texts[row["doc_id"]])][0] == 0
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    tokens = sum(row["length"] for row in rows)
    assert len(windows) <= -(-tokens // 256) + 1


@pytest.mark.parametrize("seed", range(20))
def test_fullest_window_is_the_best_subset(seed):
    random = np.random.default_rng(seed)
    counts = {int(length): int(random.integers(1, 4)) for length in random.choice(np.arange(1, 40), 5, replace=False)}
    longest = max(counts)
    sums = {longest}
    for length, n in counts.items():
        sums = {total + length * k for total in sums for k in range(n - (length == longest) + 1)}
    chosen = fullest(counts, 50)
    assert all(chosen[length] <= counts[length] for length in chosen)
    assert sum(length * n for length, n in chosen.items()) == max(total for total in sums if total <= 50)


def test_plan_places_every_piece():
    counts = {50: 3, 30: 7, 20: 1, 7: 100, 1: 5}
    placed = defaultdict(int)
    for length, first, last, *_ in packing_plan(counts, 50):
        assert first == placed[length]
        placed[length] = last + 1
    assert placed == counts


def test_empty_tables_give_empty_results(odd_documents, tokenizer_dir):
    none = odd_documents.where(F.lit(False))
    assert encode_texts(none, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
    assert count_tokens(none, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
    assert pack(token_pieces(none, os.path.join(tokenizer_dir, "word_bpe_49k.json"))).count() == 0
