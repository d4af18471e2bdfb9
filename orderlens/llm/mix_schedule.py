"""Deterministic assignment of source blocks to the slots of a data mix.

The schedule is a function of the seed and the source sizes, so each task can compute its own part
independently and produces the same result on retry.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from orderlens.llm.arrays import repeat_indices, concat_ranges

SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)

_FEISTEL_ROUNDS = 6


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs * size``."""
    weights = np.array(weights, float)
    caps = max_epochs * np.array(sizes, float)
    targets = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ splitmix64(splitmix64(keys[pending] + step) + right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def draw_multinomial_counts(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial counts for batches of ``batch_size`` draws until all quotas are exhausted.

    Probabilities are proportional to the remaining quotas, and draws that exceed a quota are
    resampled. Batches therefore vary like independent samples, while the totals are exact.
    """
    remaining = quotas.copy()
    while size := min(batch_size, remaining.sum()):
        counts = np.zeros_like(remaining)
        while shortfall := size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


@dataclass(frozen=True)
class Schedule:
    """A schedule for sampling ``budgets`` tokens from sources containing ``sizes`` tokens.

    Each source is read in epochs. An epoch yields all full blocks, reshuffled, followed by the
    trailing partial block, if any. The last block sampled is truncated to fit the budget.

    Quotas are allocated first to spans of shards, then to individual shards by each span's task.
    """

    sizes: np.ndarray
    budgets: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def blocks_per_epoch(self) -> np.ndarray:
        return _ceil_div(self.sizes, self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.budgets, self.sizes.clip(1))
        return epochs * self.blocks_per_epoch + _ceil_div(remainder, self.block_tokens)

    @property
    def n_shards(self) -> int:
        return _ceil_div(int(self.quotas.sum()), self.shard_blocks)

    @property
    def span_shards(self) -> int:
        return max(1, int(self.n_shards**0.5) // 4)

    @property
    def n_spans(self) -> int:
        return _ceil_div(self.n_shards, self.span_shards)

    def slots(self, span: int) -> Iterator[pa.RecordBatch]:
        """Yield one record batch of slot assignments per shard in the span."""
        span_blocks = self.span_shards * self.shard_blocks
        span_counts = draw_multinomial_counts(
            self.quotas, span_blocks, np.random.default_rng([self.seed, 0])
        )
        draw_offsets = sum(islice(span_counts, span), np.zeros_like(self.sizes))
        rng = np.random.default_rng([self.seed, span + 1])
        shard_counts = draw_multinomial_counts(
            next(span_counts), self.shard_blocks, rng
        )
        for shard, counts in enumerate(shard_counts, span * self.span_shards):
            slot = rng.permutation(counts.sum())
            block_cols = self._blocks(
                repeat_indices(counts), concat_ranges(draw_offsets, counts)
            )
            yield pa.record_batch(
                {"shard": np.full(len(slot), shard), "slot": slot, **block_cols}
            )
            draw_offsets += counts

    def _blocks(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the epoch, block number and token count for each source and draw index."""
        size = self.sizes[source]
        epoch, block = np.divmod(draw_index, self.blocks_per_epoch[source])
        remaining = (
            np.minimum(size, self.budgets[source] - epoch * size)
            - block * self.block_tokens
        )
        full_blocks = size // self.block_tokens
        keys = splitmix64(
            splitmix64(splitmix64(source) + self.seed) + epoch.astype(np.uint64)
        )
        is_full = block < full_blocks
        block[is_full] = permute(block[is_full], full_blocks[is_full], keys[is_full])
        length = np.minimum(remaining, self.block_tokens)
        return {"source_no": source, "epoch": epoch, "block": block, "length": length}


def _ceil_div(dividend: np.ndarray | int, divisor: int) -> np.ndarray | int:
    return -(-dividend // divisor)
