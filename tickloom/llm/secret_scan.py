"""Detect credentials by regex, and other random strings by their characters-per-token ratio.

A BPE vocabulary trained on natural text encodes it at three to five characters per token. Random
keys match few of the learned merges and average fewer than two.
"""

import base64
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tickloom.llm import arrays
from tickloom.llm.spans import Pattern, Scanner, Span
from tickloom.llm.vocabulary import resolve_tokenizer_path

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
MASK = "[SECRET]"

_KEY_NAMES = "(password|passwd|secret|token|api_?key)"
PATTERNS = (
    Pattern(
        "assign",
        rf"""(?ai){_KEY_NAMES}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint=f"(?i){_KEY_NAMES}",
        accepts=lambda match: len(match[2]) >= 8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}", hint="AKIA"),
    Pattern("hex", "(?<![0-9a-f])[0-9a-f]{32,}", hint="[0-9a-f]{32}"),
)

# Allowlist of random-looking strings that are not secrets: digests of common lengths, subresource
# integrity values, UUIDs and ULIDs.
_BENIGN_FORMATS = regex.compile(r"""(?ix)
      (?:0x)? (?:[0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96}
                 | [0-9a-f]{128})
    | sha(?:1|256|384|512)-[a-z0-9+/]+
    | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
    | (?-i:0[0-9A-HJKMNP-TV-Z]{25})
    """)
# One part of an identifier or path: a number, or single-case or camel-case words with an optional
# short numeric suffix.
_NAME_PART = regex.compile(
    r"[0-9]*+[a-z]{0,2}|(?:[A-Z]++|[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+)*+[A-Z]{0,4}+)[0-9]{0,4}+"
    r"|[0-9]++T[0-9]++Z?"
)
_SEPARATOR = regex.compile("[-_/+]")
_KEY_CHARACTERS = f"{string.ascii_letters}{string.digits}+/_-"
_CANDIDATE_BYTES = np.array([chr(byte) in _KEY_CHARACTERS for byte in range(256)])
# Long candidates are tokenised in chunks because BPE merging is slow on very long words.
_PART_LENGTH = 512
# The pre-tokenisation regex that goes with the BPE rank files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RandomStringDetector:
    """Detects runs of key characters that average at most ``max_ratio`` characters per token."""

    def __init__(
        self, path: str | Path | None = None, min_length: int = 16, max_ratio: float = 2
    ):
        self._rank_file = Path(
            path or resolve_tokenizer_path(DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
        self._encoding = None
        self.min_length = min_length
        self.max_ratio = max_ratio

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        runs = arrays.Words(texts, _CANDIDATE_BYTES)
        candidate_indices = np.flatnonzero(runs.ends - runs.starts >= self.min_length)
        starts = runs.starts[candidate_indices]
        ends = runs.ends[candidate_indices]
        rows = np.searchsorted(runs.offsets, candidate_indices, side="right") - 1
        continuations = np.flatnonzero(runs.data >> 6 == 2)
        text_starts = runs.text_offsets[rows]
        extra_bytes = continuations.searchsorted(starts) - continuations.searchsorted(
            text_starts
        )
        char_starts = starts - text_starts - extra_bytes
        for row, start, end, char_start in np.column_stack(
            [rows, starts, ends, char_starts]
        ).tolist():
            if self.is_random(runs.data[start:end].tobytes().decode()):
                yield row, Span("random", char_start, char_start + end - start)

    def is_random(self, candidate: str) -> bool:
        """Return whether a string tokenises poorly and is not a digest, identifier or name."""
        return (
            not _is_benign(candidate)
            and self.characters_per_token(candidate) <= self.max_ratio
        )

    def characters_per_token(self, candidate: str) -> float:
        """Return the average number of characters per BPE token."""
        if self._encoding is None:
            entries = map(bytes.split, self._rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encoding = tiktoken.Encoding(
                "secrets",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        chunks = (
            candidate[i : i + _PART_LENGTH]
            for i in range(0, len(candidate), _PART_LENGTH)
        )
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def build_secret_scanner(detector: RandomStringDetector | None = None) -> Scanner:
    """Build a :class:`Scanner` for ``assign``, ``access``, ``hex`` and ``random`` spans."""
    return Scanner(PATTERNS, detector or RandomStringDetector())


def _is_benign(candidate: str) -> bool:
    def is_benign_segment(segment: str) -> bool:
        parts = _SEPARATOR.split(segment)
        return all(map(_NAME_PART.fullmatch, parts)) or bool(
            _BENIGN_FORMATS.fullmatch(segment)
        )

    return all(map(is_benign_segment, candidate.split("/"))) or bool(
        _BENIGN_FORMATS.fullmatch(candidate)
    )
