"""Token ids of repeated text pieces, encoded once and looked up afterwards."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np

from finlens.llm import text


class PieceCache:
    """Maps byte spans to token ids through ``encode``, which sees each distinct piece once.

    Pieces are told apart by a 64-bit hash. The cache starts afresh when it
    holds ``max_pieces``, so its memory stays bounded on any corpus.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], max_pieces: int = 800_000):
        self.encode = encode
        self.max_pieces = max_pieces
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = array("I")

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans in order, and how many ids each span has."""
        keys, first, inverse = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.places) + len(keys) > self.max_pieces:
            self.clear()
        missing = [i for i, key in enumerate(keys) if key not in self.places]
        if missing:
            raw = data.tobytes()
            at = first[missing]
            pieces = [raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            for i, ids in zip(missing, self.encode(pieces), strict=True):
                self.places[keys[i]] = len(self.ids) << 32 | len(ids)
                self.ids.extend(ids)
        places = np.array([self.places[key] for key in keys], np.int64)
        counts = (places & 0xFFFFFFFF)[inverse]
        flat = np.frombuffer(self.ids, np.uint32) if len(self.ids) else np.zeros(0, np.uint32)
        return text.gather(flat, (places >> 32)[inverse], counts), counts
