"""Tokenizer file resolution and vectorised lookup structures."""

import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str) -> Path:
    """Return the path of ``filename`` in ``$TOKENIZER_DIR``. Only the driver reads the file."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of {filename}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class IntLookupTable:
    """A vectorised integer-to-integer map that returns ``missing`` for unknown keys."""

    def __init__(self, entries: Mapping[int, int], missing: int):
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), missing], np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class Trie:
    """Matches vocabulary tokens at many offsets of a byte array at once."""

    def __init__(self, vocab: Mapping[bytes, int]):
        children: dict[int, int] = {}
        token_id_by_node: dict[int, int] = {}
        for token, token_id in vocab.items():
            node = 0
            for byte in token:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            token_id_by_node[node] = token_id
        self._child = IntLookupTable(children, missing=0)
        self._piece = np.full(len(children) + 1, -1)
        self._piece[list(token_id_by_node)] = list(token_id_by_node.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield prefix matches as ``(length, range indices, token ids)``, shortest first."""
        indices = np.flatnonzero(starts < ends)
        positions = starts[indices]
        nodes = np.zeros(len(indices), np.int64)
        length = 0
        while len(indices):
            nodes = self._child(nodes * 256 + data[positions])
            positions, length = positions + 1, length + 1
            token_ids = self._piece[nodes]
            matched = np.flatnonzero(token_ids >= 0)
            yield length, indices[matched], token_ids[matched]
            active = np.flatnonzero((nodes > 0) & (positions < ends[indices]))
            indices = indices[active]
            positions = positions[active]
            nodes = nodes[active]
