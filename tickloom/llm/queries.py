"""Queries that apply each text operator to the full ``documents`` table of a data directory.

The results summarise texts, spans and token ids as counts and digests, which makes runs cheap to
store and compare. The operators themselves return the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    frames,
    language_id,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    substring_dedup,
)
from tickloom.llm.spans import Scanner


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single file as it may be one unsplittable row group."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) == 1:
        return docs.repartition(frames.get_shuffle_partitions(docs), "doc_id")
    return docs


def judge_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality model on the data directory's labels and score the documents.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path. The first
    path segment of a URL is commonly a language code.
    """
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality_classifier.fit(docs, labels, F.col("source"), F.col("lang")).score(
        docs
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, text evidence, site priors and ``kept`` flag."""
    scored = judge_quality(read_documents(spark, data_dir), data_dir)
    return scored.select(
        "doc_id", "kept", "quality", "evidence", "host_prior", "path_prior"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings; return each document's removed word count and kept-word digest."""
    deduped = substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    kept_words = F.array_join(frames.extract_words(F.col("kept_text")), " ")
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(kept_words, 256).alias("kept_sha256"),
        "removed",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email and IP addresses, card numbers and phone numbers in each document."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(pii.train(docs), docs)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language_id.train(docs.filter("NOT held_out"), language_id.read_pieces())
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials and other high-entropy strings in each document."""
    return _build_span_report(
        secret_scan.build_secret_scanner(), read_documents(spark, data_dir)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack(read_documents(spark, data_dir), bpe.ByteBpe()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(read_documents(spark, data_dir), bpe.ByteBpe()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise each document's quality rule results and apply the standard policy."""
    rule_results = frames.store(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.MINIMAL.violations() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that each quality rule filters out under each policy."""
    return quality_rules.compute_ablations(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )


def _build_span_report(scanner: Scanner, docs: DataFrame) -> DataFrame:
    """Return counts and a digest of pattern-matched spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda s: s.by_pattern)
    return scanner.scan(docs).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in scanner.patterns),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_added"),
    )
