"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sliding_windows,
    with_conflicting_columns,
    words,
)
from tickloom.llm import frames, near_dedup, queries
from tickloom.llm.components import connected_components
from tickloom.llm.minmax import MinMaxHasher


def shingles(text):
    normalized_words = words((text or "").encode().lower().decode())
    return (
        set(sliding_windows(normalized_words, min(5, len(normalized_words))))
        if normalized_words
        else set()
    )


def reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    component_ids = reference_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if 175 * len(a & b) >= 75 * (len(a) + len(b))
    )
    return Counter(
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(rng, text, n_edits):
    edited_words = words(text)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_words)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ENTRIES", 4000)
    rng = random.Random(3)
    base_text = generate_text("base", 200)
    passage = generate_text("passage", 80)
    texts = [apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(120)]
    texts += [f"{passage} {generate_text(n, rng.randrange(4, 60))}" for n in range(120)]
    chained_text = generate_text("chain", 150)
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 3) for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        "a b c",
        "a  b\nC",
        "a b c d",
    ]
    texts += [
        long_text := generate_text("long", 30_000),
        apply_random_edits(rng, long_text, 50),
    ]
    rows = list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))
    rows += [
        (None, base_text),
        (None, base_text),
        rows[0],
        rows[0],
        (rows[1][0], "a b c d"),
    ]

    result_df = near_dedup.find_near_duplicates(
        with_conflicting_columns(documents(spark, rows, 4))
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(rows)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    docs = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 75),
            make_text("b", 100),
            make_text("b", 74),
        ],
    )
    deduped_df = near_dedup.drop_near_duplicates(
        with_conflicting_columns(docs.union(docs))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]
    assert deduped_df.columns == with_conflicting_columns(docs).columns


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).count() == 0


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    # Each ten-word text has six shingles; a pair shares four of the eight in its union.
    word_lists = [[f"{pair_id}.{n}" for n in range(12)] for pair_id in range(3000)]
    texts = [
        " ".join(part)
        for word_list in word_lists
        for part in (word_list[:10], word_list[2:])
    ]
    hasher = MinMaxHasher(permutations=24)
    shingle_hashes, offsets = hasher.shingle_sets(pa.array(texts))
    signatures = hasher.signatures(shingle_hashes, offsets[:-1])
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert np.var(estimates) < 0.25 / 48


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    nodes = random.Random(1).sample(range(10_000), 700)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), frames.store
    )
    expected = {
        node: root for node, root in reference_components(edges).items() if node != root
    }
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_near_duplicate_query_matches_brute_force(spark, medium_dir):
    rows = queries.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    results = queries.near_duplicate_groups(spark, medium_dir).collect()
    assert Counter(map(tuple, results)) == brute_force_near_duplicates(rows)
