"""Test that packed sequences contain every token exactly once, with minimal padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import packing, packing_plan, queries


def validated_sequence_lengths(chunks):
    """Assert that sequences have no gaps or overlaps, and return their token counts."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def test_enumerates_all_strategies_of_up_to_three_chunks():
    length_mask = np.isin(np.arange(13), [1, 2, 4, 5, 6, 8, 12])
    triples = combinations_with_replacement([12, 8, 6, 5, 4, 2, 1, 0], 3)
    strategies = packing_plan.enumerate_packing_strategies(length_mask).tolist()
    assert sorted(strategies) == sorted(
        list(triple) for triple in triples if sum(triple) == 12
    )


@pytest.mark.parametrize("seed", range(4))
def test_nnls_repeat_counts_are_optimal(seed):
    histogram = np.append(
        0, np.random.default_rng(seed).integers(0, 10 ** (3 * seed + 1), 64)
    )
    strategies = packing_plan.enumerate_packing_strategies(histogram > 0)
    repeat_counts = packing_plan.solve_nnls(strategies, histogram)
    matrix = np.array(
        [np.bincount(strategy, minlength=65)[1:] for strategy in strategies]
    )
    neg_gradient = matrix @ (histogram[1:] - repeat_counts @ matrix)
    assert repeat_counts.min() >= 0 and np.count_nonzero(repeat_counts) <= 64
    assert (
        neg_gradient.max() <= 0.5
        and np.abs(neg_gradient[repeat_counts > 0]).max() < 0.01
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=24),
    st.integers(0, 24),
)
def test_plan_places_every_chunk_without_overlap(counts, max_padding):
    ranks, occupied_positions = defaultdict(list), []
    for slots in packing_plan.plan_packing(np.array([0, *counts]), max_padding):
        ranks[slots.length] += range(slots.first_rank, slots.end_rank)
        for chunk_index in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(chunk_index, slots.in_a_row)
            start = (
                slots.position
                + sequence_index * len(counts)
                + slot_index * slots.length
            )
            occupied_positions += range(start, start + slots.length)
    assert [ranks[n + 1] for n in range(len(counts))] == [
        list(range(count)) for count in counts
    ]
    assert len(occupied_positions) == len(set(occupied_positions))


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, library):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, rng.randrange(90)) for n in range(300)),
    ]
    texts += [" the" * 39] * 700 + [" the" * 63, " the" * 64]
    docs = with_conflicting_columns(documents(spark, texts))
    chunks_df = packing.pack(docs, tokenizer, capacity=64, max_padding=2)
    chunks = chunks_df.collect()
    assert all(62 <= length <= 64 for length in validated_sequence_lengths(chunks)[:-1])

    restored = defaultdict(dict)
    for sequence in packing.assemble_sequences(
        chunks_df, capacity=64, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * padding
        for segment in sequence.segments:
            segment_tokens = ids[segment.offset : segment.offset + segment.length]
            restored[segment.doc_id].update(enumerate(segment_tokens, segment.start))
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert restored[doc_id] == dict(enumerate(ids))
    assert sum(chunk.length for chunk in chunks) == sum(map(len, restored.values()))

    repacked_df = packing.pack(
        docs.repartition(7), tokenizer, capacity=64, max_padding=2
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)


def test_duplicate_and_null_id_rows_are_packed_without_splitting(spark, tokenizer):
    docs = documents(
        spark, [(None, " the" * 9), (4, " the" * 9), (4, " the" * 9), (5, None)]
    )
    chunks = packing.pack(docs, tokenizer, capacity=16, max_padding=16).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == {None: 1, 4: 2, 5: 1}
    assert validated_sequence_lengths(chunks) == [11, 10, 10]
    assert packing.pack(documents(spark, []), tokenizer).collect() == []


def test_packing_query_preserves_tokens_with_minimal_padding(
    spark, medium_dir, library
):
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    tokens_by_doc = {
        doc.doc_id: np.array(
            [*library.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc in queries.read_documents(spark, medium_dir).collect()
    }
    for chunk in chunks:
        doc_tokens = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(doc_tokens)
        assert chunk.ids_crc32 == zlib.crc32(
            doc_tokens[chunk.start : chunk.start + chunk.length]
        )
    lengths = validated_sequence_lengths(chunks)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)
