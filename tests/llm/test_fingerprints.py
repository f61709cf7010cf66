"""Test fingerprint similarity estimates against the exact Jaccard similarity of shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    python_nodes,
    with_conflicting_columns,
    words,
)
from tickloom.llm.fingerprints import Fingerprinter, with_fingerprints


def estimate_similarities(spark, pairs, fingerprinter):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = [fingerprinter.fingerprint(F.col(name)) for name in pairs_df.columns]
    return np.array(
        [
            row[0]
            for row in pairs_df.select(fingerprinter.likeness(*fingerprints)).collect()
        ]
    )


@pytest.mark.parametrize("method", [Fingerprinter(), Fingerprinter(bins=512, bits=1)])
@pytest.mark.parametrize("shingles", [3, 60, 1500])
def test_similarity_is_unbiased_regardless_of_empty_bins(spark, method, shingles):
    # Each pair shares two thirds of its shingles, giving a Jaccard similarity of 0.5.
    word_lists = [
        [f"{pair_id}.{n}" for n in range(shingles * 4 // 3 + 4)]
        for pair_id in range(100)
    ]
    pairs = [
        (" ".join(word_list[: shingles + 4]), " ".join(word_list[shingles // 3 :]))
        for word_list in word_lists
    ]
    similarities = estimate_similarities(spark, pairs, method)
    assert similarities.mean() == pytest.approx(0.5, abs=0.015)
    assert similarities.std() < 0.05


def test_similarity_of_unrelated_and_half_overlapping_texts(spark):
    prefix = generate_text("head", 50_000)
    pairs = [
        (f"{prefix} {generate_text(1, 50_000)}", f"{prefix} {generate_text(2, 50_000)}")
    ]
    pairs += [(generate_text(n, 200), generate_text(-n, 200)) for n in range(1, 30)]
    pairs += [(f"a{n}", f"b{n}") for n in range(60)]
    similarities = estimate_similarities(spark, pairs, Fingerprinter())
    assert similarities[0] == pytest.approx(1 / 3, abs=0.1)
    assert 0 <= similarities[1:].min() and similarities[1:].max() < 0.08


def test_fingerprints_depend_only_on_normalized_words(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        (None, "b a"),
        (None, "b a"),
        "a b",
    ]
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows))
    )
    results = fingerprinted_df.collect()
    assert len(results) == len(rows) and python_nodes(fingerprinted_df) == []
    distinct_pairs = {
        (tuple(words((row.text or "").lower())), row.fingerprint) for row in results
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({row.fingerprint for row in results})
    )
    assert all(
        len(bytes.fromhex(row.fingerprint)) == 128 and row.words == "mine"
        for row in results
    )
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_similarity_of_identical_and_null_fingerprints(spark):
    fingerprinter = Fingerprinter()
    assert estimate_similarities(
        spark, [("a b c", "a b c"), (None, " ")], fingerprinter
    ).tolist() == [1, 1]
    null_similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(F.lit("a")), F.lit(None).cast("string")
    )
    assert spark.range(1).select(null_similarity).first()[0] is None
