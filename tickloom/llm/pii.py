"""Detect PII with regex patterns and a character-level BiLSTM-CRF.

The tagger is trained on a bounded sample of labelled spans, then applied to the full texts in
overlapping windows. Each window is decoded independently. A span is kept if it overlaps the region
between the window's margins, where the tagger has context on both sides. Overlapping spans from
all windows of a text are then merged.
"""

import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames, pii_examples
from tickloom.llm.spans import Pattern, Scanner, Span
from tickloom.llm.tagger import Tagger

MAX_TRAINING_DOCS = 8_000
TRAINING_STEPS = 500
WINDOW = 384
MARGIN = 24
MIN_SPAN_LENGTH = 7

_EXCERPT_LENGTH = 96
_TRAINING_BATCH_SIZE = 32
_DECODING_BATCH_SIZE = 512


def _extract_digits(match: "regex.Match") -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: "regex.Match") -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: "regex.Match") -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The lookbehinds do not affect the matches. They avoid retrying at every character of a long run.
PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9](\.[0-9]+){3}",
        _is_ip_address,
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9]([\x20-]?[0-9]){11}",
        _is_card_number,
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        accepts=lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)
KINDS = tuple(pattern.kind for pattern in PATTERNS)

# The tagger sees only character classes, so it learns formats without memorising actual values.
# Class 0, whitespace, also pads windows. A final implicit class covers all other characters.
_CHAR_CLASSES = (
    " \t",
    "\n\r",
    "123456789",
    "bcef",
    "ghijklmnpqrsuvwxyz",
    string.ascii_uppercase,
    "([",
    ")]",
    *"0adot.,:@+-_/",
    "!\"#$%&'*;<=>?\\^`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        [*(chr(byte) in group for group in _CHAR_CLASSES), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)

Example = tuple[str, list[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """BIO span tagger. Tag ``2k + 1`` begins a span of kind ``k``, and ``2k + 2`` continues it."""

    tagger: Tagger

    @classmethod
    def fit(
        cls, examples: Sequence[Example], steps: int = TRAINING_STEPS, seed: int = 0
    ):
        """Train on short labelled texts augmented with synthetic PII and hard negatives."""
        tagger = Tagger.random(
            len(_CHAR_CLASSES) + 1, 2 * len(KINDS) + 1, np.random.default_rng(seed)
        )
        tagger.fit(
            _generate_training_batches(examples or [("", [])], random.Random(seed)),
            steps,
            rate=0.03,
        )
        return cls(tagger)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        class_ids, offsets = _encode_char_classes(texts)
        stride = WINDOW - 2 * MARGIN
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        origins = arrays.lengths_to_offsets(n_windows * stride + MARGIN) + MARGIN
        # Concatenate the texts with enough padding that no window overlaps two of them.
        buffer = np.zeros(origins[-1] + WINDOW, np.uint8)
        for origin, start, end in zip(
            origins.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            buffer[origin : origin + end - start] = class_ids[start:end]
        rows = np.repeat(np.arange(len(texts)), n_windows)
        shifts = (
            stride * arrays.concat_ranges(np.zeros_like(n_windows), n_windows) - MARGIN
        )
        windows = np.lib.stride_tricks.sliding_window_view(buffer, WINDOW)[
            origins[rows] + shifts
        ]

        detections = []
        for batch_start in range(0, len(windows), _DECODING_BATCH_SIZE):
            tags = self.tagger.decode(
                windows[batch_start : batch_start + _DECODING_BATCH_SIZE].T.copy()
            )
            for index in np.flatnonzero(tags.any(axis=0)).tolist():
                row, shift = int(rows[batch_start + index]), int(
                    shifts[batch_start + index]
                )
                detections += [
                    (
                        row,
                        max(start + shift, 0),
                        min(end + shift, int(lengths[row])),
                        kind,
                    )
                    for kind, start, end in _tags_to_spans(tags[:, index])
                    if start < WINDOW - MARGIN and end > MARGIN
                ]
        return (
            hit
            for hit in _merge_overlapping_spans(detections)
            if hit[1].end - hit[1].start >= MIN_SPAN_LENGTH
        )


def train(
    docs: DataFrame,
    spans: Column | None = None,
    max_docs: int = MAX_TRAINING_DOCS,
    steps: int = TRAINING_STEPS,
) -> Scanner:
    """Train a :class:`Scanner` that detects ``email``, ``ip``, ``card`` and ``phone`` spans.

    The tagger trains on one short excerpt from each of at most ``max_docs`` documents. ``spans``
    holds their labels, as structs of ``kind``, ``start`` and ``end``. If omitted, pattern matches
    serve as weak labels, so a card number with an invalid check digit is still labelled as a card.
    If ``docs`` is empty, the tagger trains on synthetic values only.
    """
    labels = [] if spans is None else [spans.alias("spans")]
    texts = docs.select("doc_id", frames.sanitize_text().alias("text"), *labels)
    sample = frames.sample_by_hash(
        texts, max_docs, docs.count(), "doc_id", F.octet_length("text")
    )
    if spans is None:
        label_patterns = [
            (
                replace(
                    pattern,
                    accepts=lambda match: 12 <= len(_extract_digits(match)) <= 19,
                )
                if pattern.kind == "card"
                else pattern
            )
            for pattern in PATTERNS
        ]
        sample = Scanner(label_patterns).scan(sample)

    row_hash = F.xxhash64("draw")
    anchor_span = F.get(
        "spans", F.pmod(row_hash, F.greatest(F.size("spans"), F.lit(1))).cast("int")
    )
    fallback_start = F.pmod(
        row_hash, F.greatest(F.length("text") - _EXCERPT_LENGTH, F.lit(1))
    )
    start = F.greatest(
        F.coalesce(anchor_span["start"] - _EXCERPT_LENGTH // 4, fallback_start),
        F.lit(0),
    )
    shift = F.col("shift")
    excerpts = sample.withColumn("shift", start.cast("int")).select(
        "draw",
        F.substr("text", shift + 1, F.lit(_EXCERPT_LENGTH)).alias("text"),
        F.filter(
            "spans", lambda s: (s.end > shift) & (s.start < shift + _EXCERPT_LENGTH)
        ).alias("spans"),
        "shift",
    )
    examples = [
        (
            text,
            [
                Span(s.kind, s.start, s.end).moved(-offset)
                for s in excerpt_spans or ()
                if s.kind in KINDS
            ],
        )
        for _, text, excerpt_spans, offset in excerpts.orderBy("draw", "text").take(
            max_docs
        )
    ]
    return Scanner(PATTERNS, SpanTagger.fit(examples, steps))


def _encode_char_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class id of each code point, as a ragged array."""
    data, offsets = arrays.flatten_bytes(texts)
    is_continuation = data >> 6 == 2
    n_skipped = np.flatnonzero(is_continuation).searchsorted(offsets)
    return _BYTE_TO_CHAR_CLASS.take(data[~is_continuation]), offsets - n_skipped


def _generate_training_batches(
    examples: Sequence[Example], rng: random.Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling about 20% of rows only from examples with spans."""
    positives = [example for example in examples if example[1]] or examples
    while True:
        texts = []
        tags = np.zeros((_TRAINING_BATCH_SIZE, _EXCERPT_LENGTH), np.intp)
        for row in tags:
            text, spans = rng.choice(positives if rng.random() < 0.2 else examples)
            for _ in range(rng.choice((0, 1) if spans else (0, 1, 2, 2, 3, 3, 3))):
                text, spans = pii_examples.augment_example(
                    text[:_EXCERPT_LENGTH], spans, rng
                )
            # Drop any value the window would truncate, since its kind depends on the missing part.
            end = min(
                [
                    _EXCERPT_LENGTH,
                    *(span.start for span in spans if span.end > _EXCERPT_LENGTH),
                ]
            )
            texts.append(text[: max(end, 0)].ljust(_EXCERPT_LENGTH))
            for span in (span for span in spans if span.end <= end):
                row[max(span.start, 0) : span.end] = 2 * KINDS.index(span.kind) + 2
                row[max(span.start, 0)] = 2 * KINDS.index(span.kind) + 1
        yield _encode_char_classes(pa.array(texts))[0].reshape(tags.shape).T, tags.T


def _tags_to_spans(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    kinds = (tags + 1) // 2
    is_boundary = (np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1)
    boundaries = [*np.flatnonzero(is_boundary).tolist(), len(tags)]
    for start, end in zip(boundaries, boundaries[1:]):
        if kinds[start]:
            yield KINDS[kinds[start] - 1], start, end


def _merge_overlapping_spans(
    detections: list[tuple[int, int, int, str]],
) -> list[tuple[int, Span]]:
    """Merge the overlapping spans of each text, keeping the kind of the longest span."""
    merged: list[tuple[int, Span]] = []
    max_length = 0
    for row, start, end, kind in sorted(detections):
        if merged and merged[-1][0] == row and start < (last := merged[-1][1]).end:
            kind = kind if end - start > max_length else last.kind
            merged[-1] = row, Span(kind, last.start, max(last.end, end))
            max_length = max(max_length, end - start)
        else:
            merged.append((row, Span(kind, start, end)))
            max_length = end - start
    return merged
