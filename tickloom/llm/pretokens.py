"""Vectorised byte-level BPE pre-tokenization for a batch of texts.

A pre-token is a run of letters, of numbers or of other symbols, with an optional leading space; a
run of whitespace; or an English contraction.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm import arrays

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# A character has the same class as a probe character if the two form a single pre-token.
_PROBE_CHARS = "a1!"
_SPACE = len(_PROBE_CHARS)
_UNKNOWN = 255


class PreTokenizer:
    """Splits texts like the ``tokenizers`` library, querying its Unicode tables lazily."""

    def __init__(self, added_tokens: Iterable[bytes] = ()):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._whole_words = b"|".join(map(re.escape, longest_first))
        self._classes = np.empty(0, np.uint8)

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-token boundaries in a batch of UTF-8 texts."""
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = True
        matches = re.finditer(self._whole_words, data) if self._whole_words else ()
        added_spans = np.array([match.span() for match in matches], np.int64).reshape(
            -1, 2
        )
        is_hard_boundary[added_spans] = True

        classes = self._classes_by_byte(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If a space, attach it to the word.
        is_space = classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_space + 1] = data[last_space] != 32
        while (is_continuation := data[last_space] >> 6 == 2).any():
            last_space -= is_continuation
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for contraction in CONTRACTIONS:
            starts = apostrophes
            for i in range(1, len(contraction)):
                starts = starts[~is_hard_boundary[starts + i]]
                starts = starts[data[starts + i] == contraction[i]]
            is_boundary[starts + 1] = False
            is_boundary[starts + len(contraction)] = True

        is_boundary[
            arrays.concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary)

    def _classes_by_byte(self, data: np.ndarray) -> np.ndarray:
        ascii_classes = self._classify(np.arange(256)).tobytes()
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data >= 128)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._classify(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        n_missing = int(code_points.max(initial=0)) + 1 - len(self._classes)
        if n_missing > 0:
            self._classes = np.append(
                self._classes, np.full(n_missing, _UNKNOWN, np.uint8)
            )
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matches_probe = [
                len(split(probe + chr(code_point))) == 1 for probe in _PROBE_CHARS
            ]
            self._classes[code_point] = [*matches_probe, True].index(True)
        return self._classes[code_points]
