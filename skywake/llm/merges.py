"""Vectorized byte-pair encoding (BPE) merges, applied to a batch of words in rank order."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa

from skywake.llm.arrays import (
    binary_array,
    change_mask,
    unpack_binary_array,
    sorted_distinct,
)
from skywake.llm.words import TOKEN_ID_DTYPE

# Sentinel token for a word boundary or a byte consumed by a merge. As a rank, it sorts last.
_NONE = np.iinfo(np.int32).max


class Vocabulary:
    """Ranked byte-level BPE tokens. Adjacent tokens merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        merges.append((_NONE << 32 | _NONE, _NONE))
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._ranks = np.array([rank for _, rank in merges], np.int32)
        # For each token, the lowest rank of any merge that takes it as input.
        self.first_use = np.full(len(self.tokens), _NONE, np.int32)
        for token_ids in np.divmod(self._pairs[:-1], 1 << 32):
            np.minimum.at(self.first_use, token_ids, self._ranks[:-1])

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `_NONE` if the pair cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the packed token ids for each word.

    Equivalent to repeatedly merging the lowest-ranked, leftmost pair until no merge applies.
    """
    return _BpeMerger(words, vocabulary).run()


class _BpeMerger:
    """Stores all words in one linked list of tokens, with an index from merge rank to positions.

    Each merge visits only its own positions and indexes the two new adjacent pairs. Stale entries
    stay in the index and are skipped by checking `_due` when their rank is popped.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        offsets, data = unpack_binary_array(words)
        self._vocabulary = vocabulary
        self._borders = offsets + np.arange(len(offsets))
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, _NONE)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._due = np.full(len(positions), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        self._enter(positions[:-1])

    def run(self) -> pa.Array:
        while self._queue:
            rank = heapq.heappop(self._queue)
            candidates = np.concatenate(self._index.pop(rank))
            positions = candidates[self._due[candidates] == rank]
            if len(positions):
                self._merge(self._independent(sorted_distinct(positions), rank), rank)
        remaining = np.flatnonzero(self._tokens != _NONE)
        return binary_array(
            remaining.searchsorted(self._borders),
            self._tokens[remaining].astype(TOKEN_ID_DTYPE),
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at `positions`."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._due[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(change_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank == _NONE:
                break
            if rank not in self._index:
                heapq.heappush(self._queue, rank)
            self._index.setdefault(rank, []).append(positions[start:end])

    def _independent(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the subset of the sorted `positions` that can be merged simultaneously."""
        if len(positions) == 1:
            return positions
        if self._vocabulary.first_use[rank] < rank and self._opens_earlier_merge(
            positions, rank
        ):
            is_leftmost = change_mask(self._borders.searchsorted(positions))
            self._enter(positions[~is_leftmost])
            return positions[is_leftmost]
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        # In an overlapping run like "aaaaa", merge every other pair, starting from the left.
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _opens_earlier_merge(self, positions: np.ndarray, rank: int) -> bool:
        """Check if this merge creates a lower-ranked pair; only edited vocabularies allow that."""
        merged_ids = np.full(len(positions) + 1, rank)
        left = np.concatenate([self._tokens[self._before[positions]], merged_ids])
        right = np.concatenate(
            [merged_ids, self._tokens[self._after[self._after[positions]]]]
        )
        return self._vocabulary.merged(left, right).min() < rank

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._due[right_positions] = _NONE
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._enter(np.concatenate([self._before[positions], positions]))
