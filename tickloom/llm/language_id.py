"""Identify languages with one unigram model per language over a shared public vocabulary.

A word can be segmented into vocabulary pieces in many ways. Its probability under a language is
the sum over all segmentations, which the forward algorithm computes in one pass. The piece
probabilities are learned by expectation-maximisation from word counts that Spark aggregates over
all training documents. Only one value per piece and language is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickloom.llm import arrays, frames
from tickloom.llm.vocabulary import Trie, resolve_tokenizer_path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Weight of the uniform distribution mixed into each language, so no piece has zero probability.
SMOOTHING = 1e-3
# Longer words are split into runs of this many bytes to keep probabilities from underflowing.
RUN_BYTES = 32

_WORD_COUNTS_SCHEMA = "lang string, word string, n long"
_PREDICTION_SCHEMA = "lang_pred string, score double"
_LATTICE_CELLS = 1 << 20
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def read_pieces(path: str | Path | None = None) -> list[bytes]:
    """Return all single bytes and a SentencePiece model's pieces, with word markers as spaces."""
    model = SentencePieceProcessor(
        model_file=str(path or resolve_tokenizer_path(DEFAULT_MODEL_FILE))
    )
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    encoded_pieces = [
        piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)
    ]
    return list(
        dict.fromkeys([*(bytes([byte]) for byte in range(256)), *encoded_pieces])
    )


class Lattice:
    """Segmentation lattice for a batch of words. Each state is a byte boundary within a run."""

    def __init__(self, trie: Trie, words: pa.Array):
        data, offsets = arrays.flatten_bytes(words)
        counts = -(-np.diff(offsets) // RUN_BYTES)
        self._run_offsets = arrays.lengths_to_offsets(counts)
        word_ids = arrays.row_indices(self._run_offsets)
        starts = offsets[word_ids] + RUN_BYTES * arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.minimum(starts + RUN_BYTES, offsets[word_ids + 1])
        self._first = starts + np.arange(len(word_ids))
        self._last = ends + np.arange(len(word_ids))
        self._states = len(data) + len(word_ids)
        # Edges are ordered by source state, and each group has at most one edge per run.
        self._edges = [
            (self._first[runs] + step, self._first[runs] + step + length, pieces)
            for step in range(RUN_BYTES)
            for length, runs, pieces in trie.matches(data, starts + step, ends)
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods: one row per word, one column per column of ``probabilities``."""
        run_log_probs = np.log(self._forward(probabilities)[self._last])
        return np.add.reduceat(run_log_probs, self._run_offsets[:-1])

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece over all segmentations for one language."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._states)
        weights = np.repeat(word_counts, np.diff(self._run_offsets))
        backward[self._last] = weights / forward[self._last]
        counts = np.zeros(len(probabilities))
        for source, target, pieces in reversed(self._edges):
            edge_mass = backward[target] * probabilities[pieces]
            backward[source] += edge_mass
            np.add.at(counts, pieces, forward[source] * edge_mass)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._states, *probabilities.shape[1:]))
        forward[self._first] = 1
        for source, target, pieces in self._edges:
            edge_mass = forward.take(source, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[target] = forward.take(target, axis=0) + edge_mass
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``probabilities`` has one row per piece and one column per language."""

    languages: Sequence[str]
    trie: Trie
    probabilities: np.ndarray
    log_priors: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, based only on the full text.

        Existing columns with those names are replaced. Null texts and texts with no letters get
        ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
        that sorts first. Duplicate rows are preserved, and empty input returns an empty DataFrame.
        """
        predict = frames.make_text_udf(
            docs, self.predict, _PREDICTION_SCHEMA, slice_bytes=8 << 20
        )
        return frames.with_struct_fields(docs, predict(frames.sanitize_text()))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            logits = (self._log_likelihoods(texts) + self.log_priors)[has_letters]
            label_ids[has_letters] = logits.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return arrays.to_struct_array(lang_pred=labels.take(label_ids), score=score)

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        unique_words, word_ids, text_ids = _extract_words(texts)
        scores = np.empty((len(self.languages), len(unique_words)), np.float32)
        for word_slice in arrays.text_slices(
            unique_words, _LATTICE_CELLS // len(self.languages)
        ):
            lattice = Lattice(self.trie, unique_words[word_slice])
            scores[:, word_slice] = lattice.log_likelihoods(self.probabilities).T
        return np.column_stack(
            [np.bincount(text_ids, row[word_ids], len(texts)) for row in scores]
        )


def train(
    docs: DataFrame, pieces: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Train a model on all rows that have both ``text`` and ``lang``.

    ``pieces`` must include all 256 single bytes. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages, which limits the size of the model sent to each task.
    """
    trie = Trie({piece: piece_id for piece_id, piece in enumerate(pieces)})
    labelled = docs.select(
        F.col("lang").cast("string"), frames.sanitize_text().alias("text")
    )
    with frames.scratch_tables(docs.sparkSession, "language_id") as store:
        word_counts = store(
            frames.map_batches(
                labelled.filter("lang IS NOT NULL"), _count_words, _WORD_COUNTS_SCHEMA
            )
            .groupBy("lang", "word")
            .agg(F.sum("n").alias("n"))
        )
        totals = dict(word_counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(totals)
        probabilities = np.full((len(pieces), len(languages)), 1 / len(pieces))
        for _ in range(iterations):
            probabilities = _run_em_step(word_counts, trie, languages, probabilities)
    return LanguageModel(
        languages, trie, probabilities, np.log([totals[x] for x in languages])
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence.

    The returned words are lowercased and prefixed with a space.
    """
    words = arrays.Words(texts, _IS_WORD_BYTE)
    unique_words, word_ids = words.distinct()
    prefixed = pc.binary_join_element_wise(
        "", pc.utf8_lower(unique_words.view(pa.string())), " "
    )
    return prefixed, word_ids, arrays.row_indices(words.offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in arrays.text_slices(texts, 8 << 20):
                words, word_ids, _ = _extract_words(texts[row_slice])
                labels = pa.repeat(language, len(words))
                yield pa.record_batch(
                    {"lang": labels, "word": words, "n": np.bincount(word_ids)}
                )


def _run_em_step(
    word_counts: DataFrame, trie: Trie, languages: list[str], probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration: compute expected piece counts per partition, then sum and normalise."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(probabilities)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_id = languages.index(language.as_py())
                for chunk in arrays.text_slices(lang_batch["word"], _LATTICE_CELLS):
                    counts[:, lang_id] += Lattice(
                        trie, lang_batch["word"][chunk]
                    ).expected_counts(
                        probabilities[:, lang_id].copy(),
                        lang_batch["n"][chunk].to_numpy(),
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    totals_df = (
        word_counts.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .sum("n")
    )
    flat_indices, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    counts = np.zeros_like(probabilities)
    counts.flat[flat_indices] = totals
    return (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)
