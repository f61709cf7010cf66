"""Score document quality from text features and site priors, with hierarchical empirical Bayes.

A host's rate of good documents is drawn from a beta distribution centred on the corpus rate, and a
path's rate from one centred on its host's. The prior strengths are estimated from the corpus by
the method of moments. A site with few documents is therefore shrunk towards its parent level,
while one with many is dominated by its own data. A document's prior is the leave-one-out posterior
mean of its path, and a text classifier supplies the log likelihood ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.quality_features import TextClassifier, features

MAX_TRAINING_ROWS = 50_000
# Prior strength is a pseudo-count of documents, clamped between 1 and this value.
MAX_PRIOR_STRENGTH = 1e6
# Clip priors away from 0 and 1 so that strong text evidence can override any site's prior.
PRIOR_FLOOR = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A text classifier with materialised per-site aggregates and host and path prior strengths."""

    classifier: TextClassifier
    host: Column
    path: Column
    sites: DataFrame
    corpus_share: float
    host_strength: float
    path_strength: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score the documents that the model was fitted on, or a subset of them.

        Adds ``evidence``, ``host_prior``, ``path_prior``, the posterior ``quality`` and ``kept``,
        replacing existing columns of those names. The threshold is inclusive. A text that is null
        or has no words is never kept. Every row is scored without truncation, including duplicates
        and rows with a null ``doc_id``. Empty input returns an empty result.
        """
        keyed = docs.select(
            F.struct("*").alias("row"),
            _score_text(docs, self.classifier).alias("evidence"),
            frames.sanitize_text().rlike(frames.WORD_PATTERN).alias("has_words"),
            *_site_columns(self.host, self.path),
        )
        doc_prob = _sigmoid(F.col("evidence") + self.classifier.prior_log_odds)

        def leave_one_out_mean(
            level: str, parent_prior: Column, strength: float
        ) -> Column:
            n_good = F.col(f"{level}_good") - doc_prob
            n_docs = F.col(f"{level}_docs") - 1
            return F.coalesce(
                (n_good + strength * parent_prior) / (n_docs + strength), parent_prior
            )

        host_prior = leave_one_out_mean(
            "host", F.lit(self.corpus_share), self.host_strength
        )
        path_prior = leave_one_out_mean("path", host_prior, self.path_strength)
        prior = F.least(
            F.greatest(path_prior, F.lit(PRIOR_FLOOR)), F.lit(1 - PRIOR_FLOOR)
        )
        quality = _sigmoid(F.col("evidence") + F.ln(prior / (1 - prior)))
        score_columns = {
            "evidence": F.col("evidence"),
            "host_prior": host_prior,
            "path_prior": path_prior,
            "quality": quality,
            "kept": F.col("has_words") & (quality >= threshold),
        }
        return keyed.join(self.sites, ["host", "path", "salt"], "left").select(
            *(
                F.col("row")[name].alias(name)
                for name in docs.columns
                if name.lower() not in score_columns
            ),
            *(column.alias(name) for name, column in score_columns.items()),
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and the first path segment from a URL, for :func:`fit`."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the classifier on at most ``max_training_rows`` labelled rows and the priors on all rows.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels are ignored, and multiple labels
    for a document are averaged. With no labels, every text containing a word is kept. Null hosts
    and paths are grouped under the empty string.
    """
    classifier = _fit_classifier(docs, labels, max_training_rows)
    doc_prob = _sigmoid(F.col("evidence") + classifier.prior_log_odds)
    path_stats = frames.store(
        docs.select(
            _score_text(docs, classifier).alias("evidence"), *_site_columns(host, path)
        )
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("path_docs"),
            F.sum(doc_prob).alias("path_good"),
            frames.salt_mask(F.col("salt")).alias("doc_salts"),
        )
    )
    host_aggregates = {
        "host_docs": F.sum("path_docs"),
        "host_good": F.sum("path_good"),
        "host_paths": F.count("*"),
    }
    site_stats = frames.store(
        frames.with_group_aggregates(path_stats, "host", "path", **host_aggregates)
    )
    salted = site_stats.withColumn("salt", frames.explode_salt_mask(F.col("doc_salts")))
    return QualityModel(classifier, host, path, salted, *_estimate_priors(site_stats))


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _score_text(docs: DataFrame, classifier: TextClassifier) -> Column:
    return frames.make_text_udf(docs, classifier.evidence, "double", 2 << 20)(
        frames.sanitize_text()
    )


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        frames.compute_salt("doc_id").alias("salt"),
    ]


def _fit_classifier(docs: DataFrame, labels: DataFrame, limit: int) -> TextClassifier:
    n_features = features(pa.array([""])).shape[1]

    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            features(texts).ravel(), n_features * np.arange(len(texts) + 1)
        )

    valid_labels = frames.store(
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = (
        frames.sample_by_hash(valid_labels, limit, valid_labels.count(), "doc_id")
        .orderBy("draw")
        .limit(limit)
    )
    features_udf = frames.make_text_udf(
        docs, extract_features, "array<double>", 2 << 20
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("features", features_udf(frames.sanitize_text()))
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    flat_features, _ = arrays.flatten_lists(sample["features"].combine_chunks())
    return TextClassifier.fit(
        flat_features.reshape(-1, n_features), sample["good"].to_numpy()
    )


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the host and path prior strengths."""
    n_docs = F.col("path_docs").cast("double")
    n_good = F.col("path_good")
    host_docs = F.col("host_docs")
    totals = site_stats.agg(
        F.sum(n_docs).alias("docs"),
        F.sum(n_good).alias("good"),
        F.count("*").alias("paths"),
        F.round(F.sum(1 / F.col("host_paths"))).alias("hosts"),
        F.sum(n_good * n_good / n_docs).alias("path_squares"),
        F.sum(n_good * F.col("host_good") / host_docs).alias("host_squares"),
        F.sum(n_docs * n_docs / host_docs).alias("path_weights"),
        F.sum(n_docs * host_docs).alias("host_weights"),
    ).first()
    if not totals.paths:
        return 0.5, MAX_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH
    base_rate = totals.good / totals.docs

    def estimate_strength(sum_squares: float, dof: float, weight: float) -> float:
        """Solve ``sum_squares = variance * (dof + (weight - dof) / (strength + 1))``."""
        excess = sum_squares / max(base_rate * (1 - base_rate), 1e-9) - dof
        if dof < 1 or excess <= 0:
            return MAX_PRIOR_STRENGTH
        return min(max((weight - dof) / excess - 1, 1.0), MAX_PRIOR_STRENGTH)

    between_hosts = totals.host_squares - totals.good * base_rate
    between_paths = totals.path_squares - totals.host_squares
    return (
        base_rate,
        estimate_strength(
            between_hosts,
            totals.hosts - 1,
            totals.docs - totals.host_weights / totals.docs,
        ),
        estimate_strength(
            between_paths,
            totals.paths - totals.hosts,
            totals.docs - totals.path_weights,
        ),
    )
