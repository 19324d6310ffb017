"""Tests for tokenization, the packing plan, and reconstructing documents from packed sequences."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabflow.llm.packing import (
    LENGTH_GROUPS,
    LARGE_PIECE_FRACTION,
    assemble_sequences,
    pack_documents,
)
from tabflow.llm.packing_plan import plan_packing
from tabflow.llm.queries import ENCODER
from tabflow.llm.tokens import Encoder
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, generate_overlapping_documents

EDGE_CASE_TEXTS = [
    "ΟΔΟΣ İstanbul é ́x",
    "it's a\x1cb c 's",
    "a<|endoftext|>b 😀 12345",
    "　",
    "x" * 3000,
]


def validate_and_count_sequences(
    lengths: list[int], capacity: int, large_piece_fraction: float, num_groups: int
) -> int:
    """Assert that the plan places every piece once without gaps or overflow, and return the sequence count."""
    sequences, pieces = defaultdict(list), []
    for slot in plan_packing(
        Counter(lengths), capacity, large_piece_fraction, num_groups
    ):
        for piece_index in range(slot.per_sequence * slot.sequences):
            sequence_index, position = divmod(piece_index, slot.per_sequence)
            sequences[slot.first_sequence + sequence_index].append(
                (slot.offset + position * slot.length, slot.length)
            )
            pieces.append((slot.length, slot.first_rank + piece_index))
    assert sorted(pieces) == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for placements in sequences.values():
        offsets, sizes = zip(*sorted(placements))
        assert [0, *np.cumsum(sizes)[:-1]] == list(offsets) and sum(sizes) <= capacity
    return len(sequences)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 60), max_size=200),
    st.sampled_from([0, 0.1, 1 / 3, 1]),
    st.integers(1, 20),
)
def test_packing_plan_is_always_valid(lengths, large_piece_fraction, num_groups):
    validate_and_count_sequences(lengths * 3, 60, large_piece_fraction, num_groups)


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert (
        validate_and_count_sequences(lengths, 100, 0.2, 5),
        brute_force.best_fit_decreasing(lengths, 100),
    ) == (900, 1100)


def test_packing_is_near_optimal_for_realistic_lengths():
    lengths = (
        np.clip(np.random.default_rng(0).lognormal(6.5, 1, 20_000), 1, 4096)
        .astype(int)
        .tolist()
    )
    assert (
        validate_and_count_sequences(lengths, 4096, LARGE_PIECE_FRACTION, LENGTH_GROUPS)
        <= 1.002 * sum(lengths) / 4096
    )


@pytest.mark.parametrize(
    "encoder", [ENCODER, Encoder("byte_bpe_50k.json", end_id=50256)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, encoder):
    rows = [*generate_overlapping_documents(0), *enumerate(EDGE_CASE_TEXTS)]
    random.Random(0).shuffle(rows)
    packed_df = pack_documents(create_corpus_df(spark, rows), encoder, capacity=128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    restored_ids = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == 128 * piece.piece == len(restored_ids[piece.doc_id])
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], encoder.file)
    )
    for doc_id, text in rows:
        assert restored_ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoder.end_id,
        ]
    assert max(map(len, sequences.values())) <= 128
    assert sum(map(len, sequences.values())) == sum(map(len, restored_ids.values()))
