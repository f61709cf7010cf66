"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the ``documents`` schema. Nulls, empty and very long texts, duplicate rows and empty
tables are handled as documented by each stage's operator. Extra input columns are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    frames,
    near_dedup,
    packing,
    queries,
    secret_scan,
    substring_dedup,
)
from tickloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return queries.judge_quality(docs, sf_dir).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word."""
    deduped_df = substring_dedup.remove_duplicate_substrings(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _recompute_n_chars(
        deduped_df.withColumn(
            "text", F.when(F.col("text").isNotNull(), F.col("kept_text"))
        )
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and other high-entropy strings with a placeholder."""
    return _recompute_n_chars(
        secret_scan.build_secret_scanner().redact(docs, secret_scan.MASK)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token IDs a position in a training sequence."""
    return packing.pack(docs, bpe.ByteBpe())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = frames.store(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def main() -> None:
    """Run the pipeline on a data folder and write the padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
