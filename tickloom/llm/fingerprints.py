"""Compact text fingerprints for estimating the Jaccard similarity of shingle sets.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012). Each shingle is hashed once; the high
bits of the hash select a bin, and each bin keeps its minimum hash. Empty bins are filled by optimal
densification (Shrivastava, 2017). Only the low bits of each bin are stored (Li and König, 2010).
Fingerprinting uses only built-in Spark functions and requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import let
from tickloom.llm import frames

_QUICK_PROBES = 12
_CHUNK_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Compute b-bit MinHash fingerprints.

    With the defaults, a fingerprint holds 128 bytes and the standard error is at most 0.04.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 64, and bits one up to 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text, of any length, as a lowercase hex string.

        Case and whitespace differences are ignored. A text shorter than one shingle is treated as
        a single shingle. Null texts and texts with no words all get the same fingerprint.
        """
        words = frames.extract_words(F.coalesce(text, F.lit("")))
        word_hashes = F.transform(words, lambda word: F.xxhash64(F.lower(word)))
        min_hashes = let(let(word_hashes, self._sorted_hashes), self._least_per_bin)
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for collisions, where different min hashes have the same low bits.
        """
        lsb_mask = sum(1 << shift for shift in range(0, _CHUNK_BITS, self.bits))

        def count_mismatches(diff: Column) -> Column:
            folded = diff
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(diff, shift))
            return F.bit_count(folded.bitwiseAND(lsb_mask))

        diffs = F.zip_with(
            self._chunks(left), self._chunks(right), lambda a, b: a.bitwiseXOR(b)
        )
        mismatches = F.aggregate(
            diffs, F.lit(0), lambda acc, diff: acc + count_mismatches(diff)
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _chunks(self, fingerprint: Column) -> Column:
        hex_chunks = F.regexp_extract_all(
            fingerprint, F.lit("." * (_CHUNK_BITS // 4)), 0
        )
        return F.transform(hex_chunks, lambda chunk: F.conv(chunk, 16, 10).cast("long"))

    def _bin(self, value: Column) -> Column:
        return (
            F.shiftright(value, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _sorted_hashes(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - self.shingle_words, F.lit(0))
        )

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(tokens, start + i) for i in range(self.shingle_words))
            )

        return F.sort_array(F.transform(starts, hash_shingle))

    def _least_per_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, i: (i == 0) | (self._bin(value) != self._bin(hashes[i - 1])),
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return one value per bin, filling each empty bin using its own random probe sequence.

        The sequence starts with a few independent probes. It then falls back to all bins, ordered
        by a hash of the two bin indices, so the first non-empty bin is found without scanning the
        empty ones. Copied values are rehashed with the target bin to keep collisions independent.
        """

        def pad_empty_bins(value: Column, i: Column) -> Column:
            gap = (
                self._bin(value)
                - F.coalesce(self._bin(F.get(min_hashes, i - 1)), F.lit(-1))
                - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(value)
            )

        def fill_empty_bins(sparse: Column) -> Column:
            def get_bin_value(bin_id: Column) -> Column:
                def probe_key(value: Column) -> Column:
                    source_bin = self._bin(value)
                    return (
                        F.xxhash64(bin_id, source_bin).bitwiseAND(-self.bins)
                        + source_bin
                    )

                probes = [
                    F.xxhash64(bin_id, F.lit(-1 - i)) for i in range(_QUICK_PROBES)
                ]
                probes.append(F.array_min(F.transform(min_hashes, probe_key)))
                values = [
                    F.get(sparse, F.pmod(probe, self.bins).cast("int"))
                    for probe in probes
                ]
                return F.coalesce(
                    F.get(sparse, bin_id), F.xxhash64(F.coalesce(*values), bin_id)
                )

            return F.transform(
                F.sequence(F.lit(0), F.lit(self.bins - 1)), get_bin_value
            )

        return let(F.flatten(F.transform(min_hashes, pad_empty_bins)), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_chunk = _CHUNK_BITS // self.bits
        low_bits_mask = (1 << self.bits) - 1

        def pack_chunk(start: Column) -> Column:
            packed = F.aggregate(
                F.slice(values, start, bins_per_chunk),
                F.lit(0).cast("long"),
                lambda acc, value: F.shiftleft(acc, self.bits)
                + value.bitwiseAND(low_bits_mask),
            )
            return F.lpad(F.hex(packed), _CHUNK_BITS // 4, "0")

        chunk_starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_chunk))
        return F.lower(F.concat_ws("", F.transform(chunk_starts, pack_chunk)))


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column with that name.

    The fingerprint depends only on the text, so duplicate rows get the same value and nulls in
    other columns have no effect. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "fingerprint", fingerprinter.fingerprint(frames.sanitize_text())
    )
