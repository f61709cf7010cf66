"""End-to-end tests of the corpus pipeline. The low-quality text and the secret are synthetic."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import frames


def write_data_folder(spark, folder, texts, labels):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_keeps_clean_text(
    spark, tmp_path, library, monkeypatch
):
    clean = [generate_text(n, 200) for n in range(40)]
    spam = [generate_text(n, 200).upper().replace(" ", "!! ") for n in range(40, 50)]
    passage = generate_text("shared", 60)
    unique = [generate_text(n, 200) for n in range(50, 53)]
    injected = [
        clean[0],
        f"{clean[1]} changed",
        f"{unique[0]} {passage}",
        f"{passage} {unique[1]}",
        f"{unique[2]} q8Zr2LxV0mTn7KwB4yHd9sGe",
        None,
    ]
    labels = [(n, int(n < 40)) for n in range(0, 50, 2)]
    folder = write_data_folder(
        spark, tmp_path, [*clean, *spam, *injected, (3, clean[3])], labels
    )
    monkeypatch.setattr("sys.argv", ["corpus_pipeline", folder, f"{folder}/sequences"])
    corpus_pipeline.main()

    doc_tokens = defaultdict(list)
    for sequence in spark.read.parquet(f"{folder}/sequences").collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for segment in sequence.segments:
            doc_tokens[segment.doc_id] += enumerate(
                ids[segment.offset :][: segment.length], segment.start
            )
    decoded = {
        n: library.decode([token for _, token in sorted(doc_tokens[n])][:-1])
        for n in doc_tokens
    }
    assert decoded == {
        **dict(enumerate(clean)),
        52: injected[2],
        53: unique[1],
        54: f"{unique[2]} [SECRET]",
    }


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        *[(None, generate_text(1, 80), None, None)] * 2,
        *[(50, generate_text(2, 30_000))] * 2,
    ]
    folder = write_data_folder(spark, tmp_path, rows, [(50, 1), (None, 0), (4, None)])
    docs = documents(spark, rows)
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = frames.store(stage(spark, with_conflicting_columns(docs), folder))
        assert filtered.dtypes == docs.dtypes, name
        assert filtered.filter(F.length("text") != F.col("n_chars")).isEmpty(), name
        assert {row.text for row in filtered.collect()} >= {
            generate_text(1, 80),
            generate_text(2, 30_000),
        }, name
    assert final_stage(spark, with_conflicting_columns(docs), folder).filter(
        "start = 0"
    ).count() == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).count()
        == 0
    )
