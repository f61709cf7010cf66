"""Byte-level BPE encoding and decoding, using speculative tokenization with verification.

A task encodes each distinct word in its batch once. Greedy longest match proposes the tokens. They
are the correct encoding if and only if every adjacent pair is unchanged when re-encoded on its own
(Berglund and van der Merwe, 2023), a check that is vectorized over all pairs. Only the words that
fail it fall back to pairwise merging.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, which
a data loader can memory-map without parsing.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.pretokens import PreTokenizer
from tickloom.llm.vocabulary import IntLookupTable, Trie, resolve_tokenizer_path

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Greedy matching is rarely correct for longer words, so they go straight to exact merging.
LONG_WORD_BYTES = 64

# Larger slices have a lower proportion of distinct words to encode.
_ENCODE_SLICE_BYTES = 8 << 20
_NO_MERGE_RANK = 1 << 30
_EMPTY = -1


def encode(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Add ``ids`` and ``n_tokens``, replacing any existing columns with those names.

    Every row, including duplicates, is encoded independently and without truncation, regardless of
    its other columns. Null text is treated as empty and has no ids. Empty input gives empty output.
    """
    encode_udf = frames.make_text_udf(
        docs, tokenizer.encode, "binary", _ENCODE_SLICE_BYTES
    )
    return docs.withColumn("ids", encode_udf(frames.sanitize_text())).withColumn(
        "n_tokens", _token_count()
    )


def decode(df: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, replacing any existing column with that name.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = frames.make_text_udf(df, tokenizer.decode, "binary")
    return df.withColumn(
        "decoded", _decode_utf8(decode_udf(F.coalesce("ids", F.lit(b""))))
    )


def encode_and_decode(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` in one UDF to avoid sending the ids back to Python."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return arrays.to_struct_array(ids=ids, decoded=tokenizer.decode(ids))

    round_trip_udf = frames.make_text_udf(
        docs, round_trip, "ids binary, decoded binary", _ENCODE_SLICE_BYTES
    )
    return frames.with_struct_fields(
        docs, round_trip_udf(frames.sanitize_text())
    ).withColumns(
        {"n_tokens": _token_count(), "decoded": _decode_utf8(F.col("decoded"))}
    )


def _token_count() -> Column:
    return (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")


def _decode_utf8(text_bytes: Column) -> Column:
    return F.make_valid_utf8(text_bytes.cast("string"))


def _unicode_to_bytes() -> dict[int, int]:
    """Map the code points in a vocabulary file to bytes. Printable bytes represent themselves."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


class ByteBpe:
    """A vectorized byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    As in that library, the text of an added token, such as the end-of-text marker, is encoded as
    that token. With ``split_added_tokens`` it is treated as ordinary text.
    """

    def __init__(
        self, path: str | Path | None = None, split_added_tokens: bool = False
    ):
        spec = json.loads(
            Path(path or resolve_tokenizer_path(DEFAULT_TOKENIZER_FILE)).read_text(
                encoding="utf-8"
            )
        )
        _validate_byte_level_spec(spec)
        vocabulary = spec["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        id_to_bytes = {
            token: text.translate(byte_decoder).encode("latin-1")
            for text, token in vocabulary.items()
        }
        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes |= {
            token: token_bytes for token_bytes, token in added_tokens.items()
        }
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self.size + 1)]
        )
        self._added = {} if split_added_tokens else added_tokens
        self._splitter = PreTokenizer(self._added)
        self._byte_tokens = np.empty(256, np.int64)
        self._byte_tokens[list(byte_decoder.values())] = [
            vocabulary[chr(c)] for c in byte_decoder
        ]

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        keys = (self._left * self.size + self._right).tolist()
        self._rank_of_key = IntLookupTable(
            dict(zip(keys, ranks.tolist())), missing=_NO_MERGE_RANK
        )
        self._made_at = np.full(self.size, -1)
        self._made_at[self._merged] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after the merges of its parts"
            )
        self._trie = Trie(
            {id_to_bytes[token]: token for token in self._reachable_tokens().tolist()}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, text_offsets = arrays.flatten_bytes(texts)
        word_offsets = self._splitter.cuts(data, text_offsets)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        packed, offsets = arrays.flatten_bytes(encoded.take(words.indices))
        return arrays.to_binary_array(
            packed, offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to bytes."""
        data, offsets = arrays.flatten_bytes(packed)
        token_bytes = self._spellings.take(np.minimum(data.view(ID_TYPE), self.size))
        text, token_offsets = arrays.flatten_bytes(token_bytes)
        return arrays.to_binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair's concatenated bytes encode back to the same two tokens.

        The merges that built the tokens are undone along their boundary, latest first. A pair is
        incompatible if the subtokens then adjacent would have merged before the merge just undone.
        When two merges have the same rank, the leftmost is applied first.
        """
        is_compatible = self._rank(left, right) == _NO_MERGE_RANK
        indices = np.arange(len(left))
        while len(indices):
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            latest_rank = np.maximum(left_rank, right_rank)
            undo_right = right_rank >= left_rank
            left = np.where(undo_right, left, self._right[latest_rank])
            right = np.where(undo_right, self._left[latest_rank], right)
            crosses_boundary = self._rank(left, right) < latest_rank + undo_right
            is_compatible[indices[crosses_boundary]] = False
            pending = np.flatnonzero((latest_rank >= 0) & ~crosses_boundary)
            indices = indices[pending]
            left = left[pending]
            right = right[pending]
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rank_of_key(left * self.size + right)

    def _reachable_tokens(self) -> np.ndarray:
        """Return the tokens whose bytes encode back to that token. Only these may be proposed."""
        data, offsets = arrays.flatten_bytes(self._spellings)
        tokens = np.flatnonzero(np.diff(offsets))
        out_ids = np.full(len(data), _EMPTY)
        self._merge_in_lockstep(data, offsets[tokens], offsets[tokens + 1], out_ids)
        return tokens[out_ids[offsets[tokens]] == tokens]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as packed ids. ``out_ids`` stores each token at its starting byte offset."""
        data, offsets = arrays.flatten_bytes(words)
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > LONG_WORD_BYTES
        out_ids = np.full(len(data), _EMPTY)
        self._propose(data, starts[~is_long], ends[~is_long], out_ids)

        positions = np.flatnonzero(out_ids != _EMPTY)
        word_idx = arrays.row_indices(np.searchsorted(positions, offsets))
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed = np.zeros(len(words), bool)
        failed[
            word_idx[
                pair_idx[
                    ~self.stay_apart(
                        out_ids[positions[pair_idx]], out_ids[positions[pair_idx + 1]]
                    )
                ]
            ]
        ] = True
        self._merge_in_lockstep(data, starts[failed], ends[failed], out_ids)
        if is_long.any():
            self._merge_by_heap(data, starts[is_long], ends[is_long], out_ids)

        for token_bytes, token in self._added.items():
            if (index := pc.index(words, token_bytes).as_py()) >= 0:
                out_ids[starts[index] : ends[index]] = [token] + [_EMPTY] * (
                    len(token_bytes) - 1
                )
        positions = np.flatnonzero(out_ids != _EMPTY)
        return arrays.to_binary_array(
            out_ids[positions].astype(ID_TYPE), np.searchsorted(positions, offsets)
        )

    def _propose(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        out_ids: np.ndarray,
    ) -> None:
        """Tokenize each word from left to right by greedy longest match."""
        while len(starts):
            match_lengths = np.zeros(len(starts), np.int64)
            for length, indices, tokens in self._trie.matches(data, starts, ends):
                match_lengths[indices] = length
                out_ids[starts[indices]] = tokens
            pending = np.flatnonzero(starts + match_lengths < ends)
            starts = (starts + match_lengths)[pending]
            ends = ends[pending]

    def _merge_in_lockstep(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        out_ids: np.ndarray,
    ) -> None:
        """Run vectorized exact BPE, merging the lowest-ranked pair of every word per iteration."""
        counts = ends - starts
        positions = arrays.concat_ranges(starts, counts)
        out_ids[positions] = self._byte_tokens[data[positions]]
        ranks = self._rank(out_ids[positions], np.roll(out_ids[positions], -1))
        while len(counts):
            offsets = arrays.lengths_to_offsets(counts)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best_pairs = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 < _NO_MERGE_RANK
            pair_idx = best_pairs[has_merge] & 0xFFFFFFFF
            out_ids[positions[pair_idx]] = merged = self._merged[ranks[pair_idx]]
            out_ids[positions[pair_idx + 1]] = _EMPTY
            # Ranks of pairs that span two words belong to a word's last token and are reset above.
            ranks[pair_idx] = self._rank(
                merged, out_ids[positions.take(pair_idx + 2, mode="clip")]
            )
            ranks[pair_idx - 1] = self._rank(out_ids[positions[pair_idx - 1]], merged)
            keep_mask = np.repeat(has_merge, counts)
            keep_mask[pair_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            counts = counts[has_merge] - 1

    def _merge_by_heap(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        out_ids: np.ndarray,
    ) -> None:
        """Run exact BPE on words of any length, in ``O(n log n)`` time for ``n`` bytes."""
        pairs = zip(self._left.tolist(), self._right.tolist())
        ranks = {pair: rank for rank, pair in enumerate(pairs)}
        merged = self._merged.tolist()
        for start, end in zip(starts.tolist(), ends.tolist()):
            tokens = [_EMPTY, *self._byte_tokens[data[start:end]].tolist(), _EMPTY]
            prev_pos = list(range(-1, len(tokens) - 1))
            next_pos = list(range(1, len(tokens) + 1))
            adjacent_pairs = enumerate(zip(tokens, tokens[1:]))
            heap = sorted(
                (ranks[pair], pos) for pos, pair in adjacent_pairs if pair in ranks
            )
            while heap:
                rank, pos = heapq.heappop(heap)
                right = next_pos[pos]
                if ranks.get((tokens[pos], tokens[right])) != rank:
                    continue
                tokens[pos], tokens[right] = merged[rank], _EMPTY
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if (pair := (tokens[left], tokens[next_pos[left]])) in ranks:
                        heapq.heappush(heap, (ranks[pair], left))
            out_ids[start:end] = tokens[1:-1]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
