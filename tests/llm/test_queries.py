"""Tests for behavior shared by all per-document queries."""

import pytest

from tests.llm.corpus import documents, with_conflicting_columns
from tickloom.llm import queries

PER_DOCUMENT_QUERIES = [
    queries.document_quality,
    queries.repeated_passages,
    queries.personal_data,
    queries.languages,
    queries.secrets,
    queries.packed_pieces,
    queries.token_round_trip,
    queries.near_duplicate_groups,
    queries.rule_verdicts,
]


@pytest.fixture(scope="module")
def only_nulls(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nulls")
    docs = documents(
        spark, [(1, None, None, None), (None, None, None, None)], partitions=1
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(None, None)], "doc_id long, quality int")
    with_conflicting_columns(labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_null_documents_produce_non_null_results(spark, only_nulls, query):
    rows = query(spark, only_nulls).collect()
    assert sorted(str(row.doc_id) for row in rows) == ["1", "None"]
    assert all(None not in row for row in rows if row.doc_id)
