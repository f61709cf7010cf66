"""Detect and redact sensitive text spans. Offsets are measured in code points."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tickloom.llm import arrays, frames

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
# Detector spans with fewer characters than this outside pattern matches are dropped as duplicates.
MIN_NEW_CHARACTERS = 4

_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)


class Span(NamedTuple):
    """The half-open character range ``[start, end)`` of a text."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False

    def moved(self, offset: int) -> "Span":
        """Return a copy shifted right by ``offset`` characters."""
        return self._replace(start=self.start + offset, end=self.end + offset)


@dataclass(frozen=True)
class Pattern:
    """A rule for the leftmost non-overlapping matches of ``expression``, filtered by ``accepts``.

    ``hint`` is an RE2 prefilter that must match within every text that has an accepted match. It
    runs on whole batches, so most texts skip the slower search.
    """

    kind: str
    expression: str
    hint: str
    accepts: Callable[..., bool] = bool


Detector = Callable[[pa.Array], Iterable[tuple[int, Span]]]


@dataclass(frozen=True)
class Scanner:
    """Finds spans using regex patterns and an optional detector.

    Pattern matches are always kept. The detector yields extra ``(row, span)`` pairs per batch.
    """

    patterns: Sequence[Pattern]
    detector: Detector | None = None

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column, with spans ordered by start and then kind.

        Each row, including duplicates, is scanned independently and in full, regardless of its
        other columns. Null text is treated as empty and has no spans. Empty input returns an
        empty result.
        """
        find_spans_udf = frames.make_text_udf(docs, self._span_lists, SPANS_TYPE)
        return docs.withColumn("spans", find_spans_udf(frames.sanitize_text()))

    def redact(self, docs: DataFrame, mask: str) -> DataFrame:
        """Replace spans in ``text`` with ``mask``, merging overlapping or adjacent spans.

        Null text stays null.
        """

        def redact_batch(texts: pa.Array, is_null: pa.Array) -> pa.Array:
            spans_by_row = self.find(texts)
            has_spans = np.zeros(len(texts), bool)
            has_spans[list(spans_by_row)] = True
            redacted = [
                _mask_spans(texts[row].as_py(), spans_by_row[row], mask)
                for row in sorted(spans_by_row)
            ]
            texts = pc.replace_with_mask(
                texts, has_spans, pa.array(redacted, texts.type)
            )
            return pc.if_else(is_null, None, texts)

        redact_udf = frames.make_text_udf(docs, redact_batch, "string")
        return docs.withColumn(
            "text", redact_udf(frames.sanitize_text(), docs["text"].isNull())
        )

    def find(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return a batch's sorted spans, keyed by the index of each row that has any."""
        spans_by_row = defaultdict(list)
        detected_by_row = defaultdict(list)
        for pattern in self.patterns:
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, pattern.hint)
            ).tolist():
                matches = regex.finditer(pattern.expression, texts[row].as_py())
                for match in filter(pattern.accepts, matches):
                    spans_by_row[row].append(
                        Span(pattern.kind, *match.span(), by_pattern=True)
                    )
        for row, span in self.detector(texts) if self.detector else ():
            detected_by_row[row].append(span)
        for row, spans in detected_by_row.items():
            uncovered = np.ones(max(span.end for span in spans), bool)
            for pattern_span in spans_by_row[row]:
                uncovered[pattern_span.start : pattern_span.end] = False
            spans_by_row[row] += [
                s
                for s in spans
                if uncovered[s.start : s.end].sum() >= MIN_NEW_CHARACTERS
            ]

        rank = {pattern.kind: i for i, pattern in enumerate(self.patterns)}
        for spans in spans_by_row.values():
            spans.sort(
                key=lambda span: (span.start, rank.get(span.kind, len(rank)), span.end)
            )
        return spans_by_row

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        spans_by_row = self.find(texts)
        counts = np.zeros(len(texts), np.int64)
        counts[list(spans_by_row)] = [len(spans) for spans in spans_by_row.values()]
        flat_spans = pa.array(
            [tuple(span) for row in sorted(spans_by_row) for span in spans_by_row[row]],
            _SPAN,
        )
        return arrays.to_list_array(flat_spans, arrays.lengths_to_offsets(counts))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*unmasked_parts, text[cursor:]])
