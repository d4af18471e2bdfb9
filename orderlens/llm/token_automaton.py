"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

It follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
Initially, a single state has a self-loop for every byte. Each merge ``u v``, in order, then adds:

* alongside every arc ``u``, an arc ``uv`` to the target state of ``v``;
* a copy of the target state of ``u`` without the arc ``v``, to which all arcs ``u`` are redirected.

All arcs with the same label share a target state, so that label identifies the state. Every word
matches exactly one path, whose labels are the word's tokens.

A dense transition table would be quadratic in the vocabulary size. Instead, each state stores only
the arcs removed by its own merges and a link to the state it was copied from: one entry per merge.
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlens.llm.arrays import lengths_to_offsets

# Sentinel for both the start state and a missing label.
NONE = -1

# At or below this many unfinished words, vectorization costs more than it saves.
_FEW_WORDS = 24


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


class _AutomatonBuilder:
    """Builds the automaton one merge at a time."""

    def __init__(self, alphabet: Sequence[int]):
        self.applied: list[Merge] = []
        self.added_by = dict.fromkeys(alphabet, NONE)
        self.removed_by: dict[tuple[int, int], int] = {}
        self.awaited: set[int] = set()

    def add(self, merge: Merge) -> None:
        """Apply a merge, or skip it if its two labels are not consecutive on any path."""
        missing = {label for label in merge[:2] if label not in self.added_by}
        self.awaited |= missing
        if missing or not self._has_arc(merge.left, merge.right):
            return
        if merge.merged in self.awaited:
            raise ValueError(
                f"Token {merge.merged} is used by a merge before a merge makes it."
            )
        self.added_by[merge.merged] = self.removed_by[merge[:2]] = len(self.applied)
        self.applied.append(merge)

    def _has_arc(self, state: int, label: int) -> bool:
        label_origins = list(self._origins(label, "left"))
        for origin_state, copied_at in self._origins(state, "right"):
            for origin_label, merged_at in label_origins:
                removed_at = self.removed_by.get((origin_state, origin_label))
                if (
                    removed_at is not None
                    and removed_at < copied_at
                    and removed_at <= merged_at
                ):
                    return False
        return True

    def _origins(self, label: int, side: str) -> Iterator[tuple[int, int]]:
        """Walk down one side of a label's merge tree, yielding each label and its consuming merge's rank."""
        rank = len(self.applied)
        while True:
            yield label, rank
            rank = self.added_by[label]
            if rank == NONE:
                return
            label = getattr(self.applied[rank], side)


class TokenAutomaton:
    """The tokenization DFA for a list of byte-level BPE merges.

    ``vocabulary`` maps token ids to bytes. ``special_tokens`` are additional tokens that always
    make up a whole word, such as an end-of-text marker.
    """

    def __init__(
        self,
        vocabulary: Mapping[int, bytes],
        merges: Sequence[Merge],
        special_tokens: Mapping[int, bytes],
    ):
        alphabet = [token for token, piece in vocabulary.items() if len(piece) == 1]
        if len(alphabet) != 256:
            raise ValueError(
                "The vocabulary must have one token for each of the 256 bytes."
            )
        builder = _AutomatonBuilder(alphabet)
        for merge in merges:
            builder.add(merge)
        pieces = {**vocabulary, **special_tokens}
        self.size = max(pieces) + 1
        dense_pieces = [pieces.get(token, b"") for token in range(self.size)]
        self.spellings = pa.array(dense_pieces, pa.large_binary())
        self._lengths = np.array([len(piece) for piece in dense_pieces])
        self._tabulate_arcs(builder.applied)
        self._index_spellings(
            {pieces[token]: token for token in [*builder.added_by, *special_tokens]}
        )

    def _tabulate_arcs(self, applied_merges: Sequence[Merge]) -> None:
        """Build the transition table, with each arc and those derived from it in contiguous columns."""
        widths = [1] * self.size
        for left, _, merged in reversed(applied_merges):
            widths[left] += widths[merged]
        offsets = lengths_to_offsets(np.array(widths)).tolist()
        column, end, self._row_width = offsets[:-1], offsets[1:], offsets[-1]
        self._copied_from = np.full(self.size, NONE)
        self._copied_at = np.zeros(self.size, np.int64)
        gaps = [(NONE, NONE, 0)]
        for rank, (left, right, merged) in enumerate(applied_merges):
            row_start = left * self._row_width
            gaps.append((row_start + column[right], row_start + end[right], rank))
            column[merged], end[merged] = end[left] - widths[merged], end[left]
            end[left] = column[merged]
            self._copied_from[merged], self._copied_at[merged] = right, rank
        self._column = np.array(column)
        self._gap_start, self._gap_end, self._gap_gadget = np.array(
            sorted(gaps)
        ).T.copy()

    def _index_spellings(self, labels: Mapping[bytes, int]) -> None:
        """Build a trie for finding the labels that match the next bytes. Node 0 is the root."""
        prefixes = sorted(
            {piece[: i + 1] for piece in labels for i in range(len(piece))}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._parent = np.array(
            [NONE, *(nodes[prefix[:-1]] for prefix in prefixes)], np.int32
        )
        self._pack_trie(self._parent[1:], np.array([prefix[-1] for prefix in prefixes]))
        longest_match = {b"": NONE}
        for prefix in prefixes:
            longest_match[prefix] = labels.get(prefix, longest_match[prefix[:-1]])
        self._longest_at_node = np.array(list(longest_match.values()), np.int32)
        self._shorter = np.full(self.size, NONE)
        self._shorter[list(labels.values())] = [
            longest_match[piece[:-1]] for piece in labels
        ]

    def _pack_trie(self, parents: np.ndarray, last_bytes: np.ndarray) -> None:
        """Pack each node's children into a row indexed by byte, from its lowest byte to its highest.

        An out-of-range byte indexes into another row, so the node found has a different parent.
        """
        min_byte = np.full(len(parents) + 1, 255)
        max_byte = np.full(len(parents) + 1, NONE)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        offsets = 256 + lengths_to_offsets((max_byte - min_byte + 1).clip(0))
        self._trie_row = (offsets[:-1] - min_byte).astype(np.int32)
        self._trie = np.zeros(offsets[-1] + 256, np.int32)
        self._trie[self._trie_row[parents] + last_bytes] = np.arange(
            1, len(parents) + 1
        )

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether the transition table has an arc for each (state, label) pair."""
        exists = labels != NONE
        active = np.flatnonzero(exists & (states != NONE))
        rows = states[active].astype(np.int64)
        rank_limit = len(self._gap_start)
        while len(active):
            cells = rows * self._row_width + self._column[labels[active]]
            gaps = self._gap_start.searchsorted(cells, "right") - 1
            is_removed = (cells < self._gap_end[gaps]) & (
                self._gap_gadget[gaps] < rank_limit
            )
            exists[active[is_removed]] = False
            inherited_idx = np.flatnonzero(
                ~is_removed & (self._copied_from[rows] != NONE)
            )
            active = active[inherited_idx]
            rows = rows[inherited_idx]
            rows, rank_limit = self._copied_from[rows], self._copied_at[rows]
        return exists

    def encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words, returning the token ids and each word's offset into them.

        The search is vectorized across words. It tries the longest matching arc first and backtracks
        from dead ends. At most one path reaches each byte, so it runs in linear time.
        """
        longest_match = self._longest_labels(data, offsets)
        path = np.full(len(data), NONE, np.int32)
        start, end = offsets[:-1], offsets[1:]
        pos, label = start, longest_match[start]
        while len(pos) > _FEW_WORDS:
            state = np.where(pos > start, path[pos - 1], NONE)
            advance = self.has_arc(state, label)
            backtrack = label == NONE
            path[pos[backtrack] - 1] = NONE
            pos = (
                pos + advance * self._lengths[label] - backtrack * self._lengths[state]
            )
            path[pos[advance] - 1] = label[advance]
            label = np.where(
                advance,
                longest_match[pos],
                self._shorter[np.where(backtrack, state, label)],
            )
            active = np.flatnonzero(pos < end)
            start, end, pos, label = (
                array[active] for array in (start, end, pos, label)
            )
        for word in zip(start.tolist(), end.tolist(), pos.tolist(), label.tolist()):
            self._finish_word(path.data, longest_match.data, *word)
        last_byte_idx = np.flatnonzero(path != NONE)
        return path[last_byte_idx], last_byte_idx.searchsorted(offsets)

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest matching label at each position, without crossing word boundaries."""
        deepest_node = np.zeros(len(data) + 1, np.int32)
        start = np.arange(len(data))
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - start
        depth = 0
        while len(start):
            node = deepest_node[start]
            child = self._trie.take(self._trie_row.take(node) + data[start + depth])
            matched_idx = np.flatnonzero(self._parent.take(child) == node)
            start, depth = start[matched_idx], depth + 1
            deepest_node[start] = child[matched_idx]
            start = start[remaining_bytes[start] > depth]
        return self._longest_at_node[deepest_node]

    def _finish_word(
        self,
        path: memoryview,
        longest_match: memoryview,
        start: int,
        end: int,
        pos: int,
        label: int,
    ) -> None:
        """Finish tokenizing a single word with a scalar loop."""
        lengths = self._lengths.data
        shorter_match = self._shorter.data
        while pos < end:
            state = path[pos - 1] if pos > start else NONE
            if label == NONE:
                path[pos - 1] = NONE
                pos = pos - lengths[state]
                label = shorter_match[state]
            elif self._has_one_arc(state, label):
                pos += lengths[label]
                path[pos - 1], label = label, longest_match[pos]
            else:
                label = shorter_match[label]

    def _has_one_arc(self, state: int, label: int) -> bool:
        column = self._column.item(label)
        rank_limit = len(self._gap_start)
        while state != NONE:
            cell = state * self._row_width + column
            gap = bisect_right(self._gap_start.data, cell) - 1
            if (
                cell < self._gap_end.item(gap)
                and self._gap_gadget.item(gap) < rank_limit
            ):
                return False
            state, rank_limit = self._copied_from.item(state), self._copied_at.item(
                state
            )
        return True
