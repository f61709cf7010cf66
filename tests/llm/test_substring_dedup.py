"""Test substring deduplication against a brute-force lookup of exact word n-grams."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sliding_windows,
    with_conflicting_columns,
    words,
)
from tickloom.llm import arrays, queries, substring_dedup


def brute_force_dedup(rows, width):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in sliding_windows(words(text), width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, window in enumerate(sliding_windows(words(text), width))
            if doc_id is not None and first_doc_ids[window] < doc_id
            for offset in range(width)
        }
        yield doc_id, tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        )


def test_rolling_hash_depends_only_on_window_contents():
    tokens = np.random.default_rng(0).integers(0, 2**63, 3, np.uint64)[
        [0, 1, 2, 0, 1, 1, 0]
    ]
    hashes = arrays.rolling_hashes(tokens, np.arange(6), 2).tolist()
    assert hashes[0] == hashes[3]
    assert len(set(hashes)) == 5


@pytest.mark.parametrize("width", [1, 4, 13])
def test_dedup_matches_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 20_000)
    rng = random.Random(width)
    passage = generate_text("shared", 60)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [
        f"{generate_text(n, 30)} {passage}\n{generate_text(-n, 5)}"
        for n in range(1, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 5000,
        "la " * 20,
        generate_text("long", 40_000),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, passage),
        (None, passage),
        rows[70],
        (rows[71][0], texts[-1]),
        (2**62, passage),
    ]

    actual = substring_dedup.remove_duplicate_substrings(
        documents(spark, rows, 5), width
    ).collect()
    assert Counter(
        (row.doc_id, tuple(words(row.kept_text))) for row in actual
    ) == Counter(brute_force_dedup(rows, width))
    for row in actual:
        assert row.n_words == len(words(row.text))
        assert row.n_removed == row.n_words - len(words(row.kept_text))
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert all(
            prev.end < curr.start for prev, curr in zip(row.removed, row.removed[1:])
        )


def test_preserves_whitespace_and_extra_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b c d", "x\n a  b\tc d\ny  z b c d", "A b c"])
    )
    actual = collect_by_id(substring_dedup.remove_duplicate_substrings(docs, window=3))
    assert [actual[n].kept_text for n in range(3)] == ["a b c d", "x\n y  z ", "A b c"]
    assert [tuple(interval) for interval in actual[1].removed] == [(1, 5), (7, 10)]
    assert (actual[1].repeated, actual[1].fields, actual[1].n_words) == (
        "mine",
        "mine",
        10,
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        substring_dedup.remove_duplicate_substrings(documents(spark, [])).count() == 0
    )
    (row,) = substring_dedup.remove_duplicate_substrings(
        documents(spark, [None])
    ).collect()
    assert (row.n_words, row.n_removed, row.kept_text) == (0, 0, "")


def test_repeated_passages_query_matches_brute_force_on_corpus(spark, medium_dir):
    rows = queries.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    actual = collect_by_id(queries.repeated_passages(spark, medium_dir))
    assert len(actual) == len(rows)
    for doc_id, expected_words in brute_force_dedup(rows, 13):
        assert (
            actual[doc_id].kept_sha256
            == hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        )
