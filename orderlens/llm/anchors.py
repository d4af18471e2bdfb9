"""Content-defined anchor selection, so identical passages produce identical anchors.

A window's anchor is its fixed-width substring with the smallest hash (a minimizer; Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor, and those that do
form a fragment. Identical windows have the same anchor at the same relative offset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderlens.llm.arrays import run_offsets

_HASH_BASE = 0x9E3779B97F4A7C15

# Windows per chunk, sized so the arrays fit in the CPU cache.
_STRIDE = 1 << 16


class Fragments(NamedTuple):
    """Byte ranges within a batch, each with its text index, anchor offset and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fragments":
        return self._make(column[indexer] for column in self)


class AnchorFragmenter:
    """Splits texts into fragments, given a window size and anchor width in bytes."""

    def __init__(self, window: int, width: int):
        self.window, self.width = window, width
        size = _STRIDE + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64)) * np.uint64(
            _HASH_BASE
        )
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_bits = np.uint64((1 << size.bit_length()) - 1)

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Fragments]:
        """Yield ordered fragments in bounded batches. Each window is in exactly one fragment."""
        chunk_starts = range(0, len(data) - self.window + 1, _STRIDE)
        batch = []
        for chunk_start in chunk_starts:
            batch.append(self._fragments_from(chunk_start, data, offsets))
            if (
                chunk_start == chunk_starts[-1]
                or sum(len(f.text) for f in batch) >= _STRIDE // 4
            ):
                yield Fragments(*map(np.concatenate, zip(*batch)))
                batch = []

    def _fragments_from(
        self, chunk_start: int, data: np.ndarray, offsets: np.ndarray
    ) -> Fragments:
        hashes = self._hashes(
            data[chunk_start : chunk_start + _STRIDE + self.window - 1]
        )
        minimizers = hashes & ~self._place_bits
        minimizers |= self._places[: len(hashes)]
        span = 1
        n_candidates = self.window - self.width + 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        runs = run_offsets(minimizers)
        anchor_pos = (minimizers[runs[:-1]] & self._place_bits).astype(np.int64)
        text_idx = offsets.searchsorted(chunk_start + anchor_pos, "right") - 1
        start = np.maximum(chunk_start + runs[:-1], offsets[text_idx])
        end = np.minimum(
            chunk_start + runs[1:] + self.window - 1, offsets[text_idx + 1]
        )
        fragments = Fragments(
            text_idx,
            start,
            end,
            chunk_start + anchor_pos,
            hashes[anchor_pos].view(np.int64),
        )
        return fragments.take(end - start >= self.window)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=prefix_sums[1:])
        hashes = prefix_sums[self.width :] - prefix_sums[: -self.width]
        hashes *= self._inverses[: len(hashes)]
        return hashes
