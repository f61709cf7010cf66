"""Test the forward algorithm against brute-force segmentation, and accuracy on held-out texts."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import language_id, queries
from tickloom.llm.vocabulary import Trie

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cab"]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def pieces():
    return language_id.read_pieces()


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        (n, generate_text(n, 150, lang), lang) for lang in SYLLABLES for n in range(15)
    ]
    rows += [(None, text, "en") for text in EDGE_CASE_TEXTS] + [
        (1, generate_text(0, 900, "de"), None)
    ]
    return language_id.train(with_conflicting_columns(documents(spark, rows)), pieces)


def test_lattice_sums_over_all_segmentations():
    words = [b"abcab", b"aaaa", b"c", b"cabcabc"]
    weights = np.array([2, 1, 5, 3])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = language_id.Lattice(
        Trie({p: n for n, p in enumerate(PIECES)}), pa.array(words)
    )
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = list(segmentations(word))
        likelihoods.append(sum(piece_probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                counts, path, weight * piece_probs[path, 0].prod() / likelihoods[-1][0]
            )
    assert lattice.log_likelihoods(piece_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(piece_probs[:, 0], weights) == pytest.approx(counts)


def test_identifies_short_unseen_texts_regardless_of_case(spark, model):
    rows = [
        (n, generate_text(-n, 8, lang), lang)
        for lang in SYLLABLES
        for n in range(1, 50)
    ]
    rows += [(n, text.upper(), lang) for n, text, lang in rows]
    predictions = model.identify(documents(spark, rows)).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.99 * len(rows)


def test_identify_handles_edge_case_rows(spark, model):
    mostly_french_text = (
        generate_text(1, 3000, "en") + " " + generate_text(1, 60_000, "fr")
    )
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "?! 42 … ½"),
        (99, mostly_french_text),
        (99, mostly_french_text),
    ]
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert math.isfinite(row.score) and (
            0.25 <= row.score <= 1 if has_letters else row.score == 0
        )
    assert [row.lang_pred for row in predictions if row.doc_id == 99] == ["fr", "fr"]
    assert model.identify(documents(spark, [])).collect() == []


def test_handles_tied_scores_and_empty_training_set(spark, pieces):
    same_text_docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    prediction = (
        language_id.train(same_text_docs, pieces, iterations=1)
        .identify(same_text_docs)
        .first()
    )
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)
    untrained_model = language_id.train(documents(spark, []), pieces)
    assert untrained_model.identify(same_text_docs).first().lang_pred == "und"


def test_languages_query_is_accurate_on_held_out_documents(spark, medium_dir):
    results_by_id = collect_by_id(queries.languages(spark, medium_dir))
    docs = queries.read_documents(spark, medium_dir).collect()
    held_out = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in results_by_id.items() if row.held_out} == {
        doc.doc_id for doc in held_out
    }
    assert sum(
        results_by_id[doc.doc_id].lang_pred == doc.lang for doc in held_out
    ) >= 0.98 * len(held_out)
