"""Deduplicate substrings across documents, keeping the earliest document's copy.

Each sliding window of words gets a Rabin-Karp hash. The hashes are shuffled into buckets of bounded
size to find the minimum ``doc_id`` per hash. Only duplicate hashes are joined back to their
documents, where the matching windows are merged into maximal intervals and removed.

To limit skew, a task emits each distinct hash to its bucket once per batch, so even a passage
shared by a third of the corpus adds only one entry per batch. Hashes are shuffled as arrays, at
about ten bytes per window. They are 64-bit, and a second, independent hash selects the bucket. A
window can therefore collide only within its bucket, with a probability of about 3e-14 regardless
of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.arrays import Words

WINDOW_WORDS = 13
# Target input text size per bucket: about half a million windows of typical prose.
BUCKET_TEXT_BYTES = 3 << 20

_OCCURRENCES_SCHEMA = (
    "bucket int, settled boolean, hashes array<long>, doc_ids array<long>"
)
_DUPLICATES_SCHEMA = "doc_id long, hashes array<long>"
_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs under a smaller ``doc_id``.

    Returns each input row with ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word
    positions, end exclusive) and ``kept_text``, which replace input columns of those names. Words
    are removed with their trailing whitespace; all other text is unchanged.

    Duplicates are detected on the original input. Repeats within a document, or among rows that
    share a ``doc_id``, are kept. Null text is treated as empty. Rows with a null ``doc_id`` are
    left intact and cause no removals elsewhere. Texts are never truncated, and empty input returns
    an empty result.
    """
    hashes_col = frames.unique_column_name(docs, "repeated")
    duplicates = frames.store(find_duplicate_windows(docs, window)).withColumnRenamed(
        "hashes", hashes_col
    )
    dedup_udf = frames.make_text_udf(
        docs, partial(_remove_duplicate_windows, window=window), _DEDUP_RESULT_SCHEMA
    )
    joined = docs.join(duplicates, "doc_id", "left")
    return frames.with_struct_fields(
        joined, dedup_udf(frames.sanitize_text(), hashes_col)
    ).drop(hashes_col)


def find_duplicate_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return, per ``doc_id``, the window ``hashes`` that also occur under a smaller ``doc_id``.

    Documents without duplicates are omitted.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    total_bytes = docs_with_id.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = frames.get_shuffle_partitions(docs)
    buckets = num_partitions * (total_bytes // (num_partitions * BUCKET_TEXT_BYTES) + 1)
    texts = docs_with_id.select(
        F.col("doc_id").cast("long"), frames.sanitize_text().alias("text")
    )
    return (
        frames.map_batches(
            texts,
            partial(_emit_hash_occurrences, window=window, buckets=buckets),
            _OCCURRENCES_SCHEMA,
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda occurrences: _find_duplicates_in_bucket(occurrences, buckets),
            _OCCURRENCES_SCHEMA,
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_group_duplicates_by_document, _DUPLICATES_SCHEMA)
    )


def _compute_window_offsets(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's first word, and the offsets of each text's windows."""
    counts = np.maximum(words.counts - window + 1, 0)
    return arrays.concat_ranges(words.offsets[:-1], counts), arrays.lengths_to_offsets(
        counts
    )


def _min_per_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same hash."""
    order = np.argsort(hashes)
    run_offsets = arrays.run_offsets(hashes[order])
    minima = np.empty_like(values)
    minima[order] = np.repeat(
        np.minimum.reduceat(values[order], run_offsets[:-1]), np.diff(run_offsets)
    )
    return minima


def _emit_hash_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit the first occurrence of each hash per document slice, bucketed by a secondary hash.

    Occurrences in later documents of the slice are known duplicates. They are marked ``settled``
    and bucketed by document instead, which avoids skew from hot hashes.
    """
    for batch in batches:
        for rows in arrays.text_slices(batch["text"]):
            chunk = batch[rows].sort_by("doc_id")
            words = Words(chunk["text"])
            word_hashes, (starts, offsets) = words.hashes(), _compute_window_offsets(
                words, window
            )
            hashes = arrays.rolling_hashes(word_hashes, starts, window)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
            indices = np.arange(len(hashes))
            first_idx = _min_per_hash(hashes, indices)
            unique_idx = indices[first_idx == indices]
            duplicate_idx = indices[doc_ids > doc_ids[first_idx]]
            bucket_hashes = arrays.rolling_hashes(
                word_hashes, starts[unique_idx], window, arrays.SECONDARY_HASH_BASE
            )
            yield _packed(
                hashes[unique_idx], doc_ids[unique_idx], buckets, bucket_hashes
            )
            yield _packed(hashes[duplicate_idx], doc_ids[duplicate_idx], buckets)


def _packed(
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    buckets: int,
    bucket_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack hash occurrences into one row per bucket.

    Without ``bucket_hashes``, they are marked ``settled`` (known duplicates) and bucketed by
    document. Input order is preserved within each row so that the ids compress well.
    """
    known_duplicates = bucket_hashes is None
    bucket_ids = (
        (arrays.mix64(doc_ids) if known_duplicates else bucket_hashes) >> 24
    ) % buckets
    sorted_keys = np.sort((bucket_ids << 32) | np.arange(len(bucket_ids)))
    bucket_ids = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    run_offsets = arrays.run_offsets(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_offsets[:-1]].astype(np.int32),
            "settled": np.full(len(run_offsets) - 1, known_duplicates),
            "hashes": arrays.to_list_array(hashes[order], run_offsets),
            "doc_ids": arrays.to_list_array(doc_ids[order], run_offsets),
        }
    )


def _unpack_occurrences(
    occurrences: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = arrays.flatten_lists(occurrences["hashes"].combine_chunks())
    doc_ids, _ = arrays.flatten_lists(occurrences["doc_ids"].combine_chunks())
    return (
        hashes,
        doc_ids,
        np.repeat(occurrences["settled"].to_numpy(), np.diff(offsets)),
    )


def _find_duplicates_in_bucket(occurrences: pa.Table, buckets: int) -> pa.Table:
    hashes, doc_ids, is_known_duplicate = _unpack_occurrences(occurrences)
    duplicate_idx = np.flatnonzero(
        is_known_duplicate | (doc_ids > _min_per_hash(hashes, doc_ids))
    )
    return pa.table(_packed(hashes[duplicate_idx], doc_ids[duplicate_idx], buckets))


def _group_duplicates_by_document(repeats: pa.Table) -> pa.Table:
    hashes, doc_ids, _ = _unpack_occurrences(repeats)
    order = np.argsort(doc_ids)
    run_offsets = arrays.run_offsets(doc_ids[order])
    return pa.table(
        {
            "doc_id": doc_ids[order[run_offsets[:-1]]],
            "hashes": arrays.to_list_array(hashes[order], run_offsets),
        }
    )


def _remove_duplicate_windows(
    texts: pa.Array, repeated: pa.Array, window: int
) -> pa.Array:
    words = Words(texts)
    starts, offsets = _compute_window_offsets(words, window)
    hashes = arrays.rolling_hashes(words.hashes(), starts, window)
    dup_hashes, dup_offsets = arrays.flatten_lists(repeated)
    is_duplicate = np.zeros(len(hashes), bool)
    for row in np.flatnonzero(np.diff(dup_offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        lookup = np.sort(dup_hashes[dup_offsets[row] : dup_offsets[row + 1]])
        is_duplicate[row_slice] = (
            lookup.take(lookup.searchsorted(hashes[row_slice]), mode="clip")
            == hashes[row_slice]
        )

    # Merge overlapping or adjacent duplicate windows into intervals, within each text only.
    starts = starts[is_duplicate]
    rows = arrays.row_indices(offsets)[is_duplicate]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(rows) > 0)
    first = starts[is_boundary[:-1]]
    end = starts[is_boundary[1:]] + window
    rows = rows[is_boundary[:-1]]

    interval_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    text_start = words.offsets[rows]
    return arrays.to_struct_array(
        n_words=words.counts,
        n_removed=np.diff(arrays.lengths_to_offsets(end - first)[interval_offsets]),
        removed=arrays.to_list_array(
            arrays.to_struct_array(start=first - text_start, end=end - text_start),
            interval_offsets,
        ),
        kept_text=_remove_word_intervals(words, first, end, interval_offsets),
    )


def _remove_word_intervals(
    words: Words, first: np.ndarray, end: np.ndarray, interval_offsets: np.ndarray
) -> pa.Array:
    """Remove the word intervals ``[first, end)``, grouped per text by ``interval_offsets``."""
    num_bytes = len(words.data)
    text_end = words.text_offsets[arrays.row_indices(interval_offsets) + 1]
    byte_starts = words.starts[first]
    byte_ends = np.minimum(np.append(words.starts, num_bytes)[end], text_end)
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=num_bytes
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    offsets = (
        words.text_offsets
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[interval_offsets]
    )
    return arrays.to_binary_array(words.data[keep_mask], offsets).view(pa.string())
