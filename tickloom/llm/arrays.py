"""Flat NumPy representations of text, for processing Arrow batches inside Spark tasks.

A ragged array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

# The multipliers are odd so that they are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF93


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    flat: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order. Sorts each row of ``flat`` in place."""
    for start, end in pairwise(offsets.tolist()):
        flat[start:end].sort()
    is_first = np.ones(len(flat) + 1, bool)
    is_first[1:-1] = flat[1:] != flat[:-1]
    is_first[offsets] = True
    return flat[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes, excluding the last, sum to less than ``limit``."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged byte array."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric lists to a ragged array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words:
    """A batch of texts split into words: maximal byte runs without space or U+0009 to U+000D.

    ``starts`` and ``ends`` locate each word in ``data``, and ``offsets`` groups the words by text.
    ``word_bytes`` is an optional lookup table of 256 booleans overriding which bytes form words.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray | None = None):
        self.data, self.text_offsets = data, text_offsets = flatten_bytes(texts)
        if word_bytes is None:
            self._inside = (data != 32) & ((data < 9) | (data > 13))
        else:
            self._inside = word_bytes[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        words = to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        distinct_words, indices = self.distinct()
        digests = map(
            xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(distinct_words))[indices]


def rolling_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = HASH_BASE,
) -> np.ndarray:
    """Compute Rabin-Karp hashes, modulo 2**64, of the windows ``tokens[start:start + width]``.

    Token ``i`` is weighted by the base to the power ``-i``. A window's polynomial is then the
    rescaled difference of two prefix sums, so its cost does not depend on its width.
    """
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    ends = starts + widths
    return ((prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively so that nearby values differ in their high bits."""
    return (values.view(np.uint64) * np.uint64(HASH_BASE)).view(np.int64)
