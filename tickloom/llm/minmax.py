"""Shingle sets and their min-max hash signatures (Ji et al., 2013)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm import arrays

SKETCH_SCHEMA = "size long, content binary, buckets array<long>"


@dataclass(frozen=True)
class MinMaxHasher:
    """Compute signatures from the minimum and maximum shingle hash under each permutation.

    Each value matches between two sets with probability equal to their Jaccard similarity, so a
    signature needs half the permutations of standard MinHash. One shingle cannot be both extremes,
    which makes the two slightly anti-correlated and reduces the variance of the estimate.

    An LSH band holds ``band_rows`` minima or ``band_rows`` maxima, never both from one permutation.
    With the defaults, the probability that two sets share no band (a false negative) is 4e-6 at a
    similarity of 0.75 and 4e-9 at 0.8.
    """

    shingle_words: int = 5
    permutations: int = 192
    band_rows: int = 6
    seed: int = 1

    def __post_init__(self):
        if min(self.shingle_words, self.permutations, self.band_rows) < 1:
            raise ValueError(
                "shingle_words, permutations and band_rows must be positive"
            )
        if self.permutations % self.band_rows:
            raise ValueError("permutations must be a multiple of band_rows")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, as a ragged array.

        ASCII letters are lowercased. The words of a text shorter than one shingle form a single
        shingle.
        """
        words = arrays.Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + (widths > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = arrays.rolling_hashes(
            words.hashes(), starts, np.repeat(widths, counts)
        )
        return arrays.distinct_per_row(shingles, arrays.lengths_to_offsets(counts))

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature row per set: all minima followed by all maxima.

        ``starts`` holds the offset of each non-empty set in ``shingles``.
        """
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        extremes = np.empty((2, self.permutations, len(starts)), np.uint32)
        for index, multiplier in enumerate(
            self._odd_numbers(self.permutations).astype(np.uint32)
        ):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=extremes[0, index])
            np.maximum.reduceat(permuted, starts, out=extremes[1, index])
        return extremes.reshape(2 * self.permutations, len(starts)).T

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, 128-bit set digest and one LSH bucket per band."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        signatures = self.signatures(shingles, offsets[:-1][sizes > 0])
        weighted = signatures * self._odd_numbers(2 * self.permutations)
        buckets = weighted.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        n_bands = 2 * self.permutations // self.band_rows
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        return arrays.to_struct_array(
            size=sizes,
            content=pa.array(digests, pa.binary()),
            buckets=arrays.to_list_array(
                buckets, arrays.lengths_to_offsets(n_bands * (sizes > 0))
            ),
        )

    def _odd_numbers(self, count: int) -> np.ndarray:
        """Generate seeded odd multipliers, which permute the integers modulo a power of two."""
        digests = [
            xxhash.xxh3_64_intdigest(b"%d" % index, self.seed) for index in range(count)
        ]
        return np.array(digests, np.uint64) | np.uint64(1)
