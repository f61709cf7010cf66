"""Tests for the quality classifier's holdout accuracy and shrinkage of site priors."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tickloom.llm import quality_classifier, queries

LABEL_SCHEMA = "doc_id long, quality int"


def fit_classifier(docs, labels, **options):
    labels_df = docs.sparkSession.createDataFrame(labels, LABEL_SCHEMA)
    return quality_classifier.fit(
        docs, labels_df, F.col("source"), F.col("lang"), **options
    )


def generate_spam(seed):
    """Generate synthetic spam text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs = queries.read_documents(spark, medium_dir)
    labels = (
        queries.read_table(spark, medium_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    scored = collect_by_id(
        fit_classifier(docs, labels[::2], max_training_rows=150).score(docs)
    )
    assert len(scored) == docs.count()
    correct = [scored[doc_id].kept == quality for doc_id, quality in labels[1::2]]
    assert sum(correct) >= 0.97 * len(correct)
    assert queries.document_quality(spark, medium_dir).count() == len(scored)


def test_prior_shrinkage_is_stronger_for_small_sites(spark):
    site_labels = {
        ("spam", "a"): [0] * 120,
        ("tiny", "a"): [0] * 2,
        ("lone", "a"): [0],
        ("news", "a"): [1] * 300,
        ("mixed", "articles"): [1] * 60,
        ("mixed", "forum"): [0] * 60,
        ("mixed", "new"): [1],
    }
    examples = [
        (host, path, label)
        for (host, path), labels in site_labels.items()
        for label in labels
    ]
    rows = [
        (n, generate_text(n, 60) if label else generate_spam(n), p, h)
        for n, (h, p, label) in enumerate(examples)
    ]
    docs = documents(spark, rows)
    model = fit_classifier(
        docs, [(n, label) for n, (_, _, label) in enumerate(examples)][::3]
    )
    scored = model.score(docs).collect()
    by_site = {(row.source, row.lang): row for row in scored}

    assert model.corpus_share == pytest.approx(361 / 544, abs=0.01)
    assert by_site["lone", "a"].path_prior == pytest.approx(model.corpus_share)
    assert (
        by_site["spam", "a"].host_prior
        < 0.02
        < 0.25
        < by_site["tiny", "a"].host_prior
        < 0.6
    )
    assert (
        by_site["mixed", "forum"].path_prior
        < 0.05
        < 0.95
        < by_site["mixed", "articles"].path_prior
    )
    assert by_site["mixed", "new"].path_prior == pytest.approx(0.5, abs=0.02)
    assert all(row.kept == examples[row.doc_id][2] for row in scored)


def test_homogeneous_sites_get_max_prior_strength(spark):
    rows = [
        (n, generate_spam(n) if n < 40 else generate_text(n, 60), "en", f"site{n % 8}")
        for n in range(160)
    ]
    model = fit_classifier(
        documents(spark, rows), [(n, int(n >= 40)) for n in range(160)]
    )
    assert (
        model.host_strength
        == model.path_strength
        == quality_classifier.MAX_PRIOR_STRENGTH
    )


@pytest.mark.parametrize(
    "labels", [[], [(20, 1), (20, 1), (21, 0), (22, None), (None, 1), (77, 0)]]
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    rows = [*EDGE_CASE_TEXTS, (20, generate_text(1, 80_000)), (21, generate_spam(1))]
    rows += [(None, generate_text(2, 90), None, None)] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    scored = fit_classifier(docs, labels).score(docs).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.quality <= 1 and (row.host, row.salt) == ("mine", "mine")
        if not labels or not words(row.text) or row.doc_id is None:
            assert row.kept == bool(words(row.text))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert fit_classifier(docs, [(1, 1)]).score(docs).collect() == []


def test_extracts_host_and_path_from_url(spark):
    urls = spark.createDataFrame(
        [("https://A.example/en/1?x=2",), ("no address",)], "url string"
    )
    actual = urls.select(
        *quality_classifier.extract_host_and_path(F.col("url"))
    ).collect()
    assert list(map(tuple, actual)) == [("a.example", "en"), (None, None)]
