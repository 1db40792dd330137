"""Tests for lossless sequence packing and for window planning against a brute-force search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from ledgerloom.llm.tokens import tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator
from tests.support import collect_sorted_rows

CHUNK_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"


def decode_token_ids(binary):
    return np.frombuffer(binary, packing.ID_TYPE).tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(frame, name):
    generator, capacity = TextGenerator(), 48
    texts = [
        *EDGE_CASE_TEXTS,
        "IT'S 12 ΟΔΟΣ ́a<|endoftext|>b",
        generator.prose(5000),
        "a " * 47,
    ]
    rows = list(
        enumerate(texts + [generator.prose(num_words) for num_words in range(40)])
    )
    rows += [rows[-1], (None, "no id")]
    chunks_df = packing.tokenize_and_chunk(
        frame(rows), tokenizer_path(name), 1, capacity
    )
    packed_df = packing.pack(chunks_df, capacity)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, capacity, 7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, sequence_lengths = Counter(), Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = decode_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected

    assert len(sequences) <= expected.total() // capacity + 2
    for sequence_id, num_tokens in sequence_lengths.items():
        padding = 0 if num_tokens.bit_count() == 1 else capacity - num_tokens
        assert (
            num_tokens <= capacity
            and decode_token_ids(sequences[sequence_id].ids)[num_tokens:]
            == [7] * padding
        )


@pytest.mark.parametrize("seed", range(20))
def test_each_window_maximizes_fill_from_remaining_chunks(seed):
    remaining = Counter(
        random.Random(seed).choices([3, 4, 7, 11, 12, 19, 23, 31], k=12)
    )
    capacity = 31
    for window, repeats in packing.plan_windows(dict(remaining), capacity):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = {
            longest + sum(subset)
            for size in range(12)
            for subset in combinations(others, size)
        }
        assert sum(window.elements()) == max(
            total for total in sums if total <= capacity
        )
        for _ in range(repeats):
            assert window <= remaining
            remaining -= window
    assert not remaining


def test_equal_length_chunks_fill_sequences_and_preserve_columns(frame):
    chunks_df = frame([(i % 7, 0, 3) for i in range(100)], CHUNK_SCHEMA)
    packed_df = packing.pack(chunks_df.withColumnRenamed("level", "offset"), 10)
    expected = [(i // 3, i % 3 * 3, "extra") for i in range(100)]
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "row") == expected


def test_rejects_chunk_exceeding_capacity(frame):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(frame([(1, 0, 11)], CHUNK_SCHEMA), 10)


def test_empty_input_returns_no_chunks(frame):
    chunks_df = packing.tokenize_and_chunk(
        frame([]), tokenizer_path("word_bpe_49k.json"), 1, 8
    )
    assert packing.pack(chunks_df, 8).collect() == []
