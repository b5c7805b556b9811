"""Vectorized byte pair encoding (BPE): apply merges to a batch of words in rank order."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

_NULL_SENTINEL = -1


class MergeTable:
    """Lookup table between each token of a ranked vocabulary and the pair it is merged from.

    Only one pair can produce a given token: the last pair merged when encoding the token's bytes.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = np.full((self.size, 2), _NULL_SENTINEL, np.int64)
        for token, rank in ranks.items():
            if len(parts := _split_before_last_merge(token, ranks)) == 2:
                self.pairs[rank] = [ranks[part] for part in parts]
        merged = np.flatnonzero(self.pairs[:, 0] != _NULL_SENTINEL)
        keys = self.pairs[merged] @ [self.size, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], self.size**2)
        self._ranks = np.append(merged[order], _NULL_SENTINEL).astype(np.int32)
        # Tokens that enable a merge of lower rank than their own. Trained vocabularies have none.
        self.out_of_order = set(
            self.pairs[merged][self.pairs[merged] > merged[:, None]].tolist()
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the merged token for each pair, or -1 if the pair has no merge."""
        keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], _NULL_SENTINEL
        )


class MergeReplay:
    """BPE encoder using linked lists of tokens and an inverted index from token pair to positions.

    Each pair is indexed by the rank of its merged token. A merge visits only its own positions and
    indexes the two new adjacent pairs at each. Stale index entries are skipped lazily.
    """

    def __init__(
        self, merges: MergeTable, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Initialize from the concatenated bytes of non-empty words, delimited by ``offsets``."""
        self._merges, self._offsets = merges, offsets
        # Append a sentinel token so that position -1 ("no neighbour") is safe to read.
        self._tokens = np.append(merges.byte_ranks[data], np.int32(_NULL_SENTINEL))
        positions = np.arange(len(data), dtype=np.int32)
        self._next = np.append(positions + 1, _NULL_SENTINEL)
        self._previous = np.append(positions - 1, _NULL_SENTINEL)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NULL_SENTINEL
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        self._index_pairs(positions)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and the word offsets."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            if len(positions := self._due(rank)):
                self._merge(rank, positions)
        valid_positions = np.flatnonzero(self._tokens != _NULL_SENTINEL)
        return self._tokens[valid_positions], np.searchsorted(
            valid_positions, self._offsets
        )

    def _due(self, rank: int) -> np.ndarray:
        """Pop the index entries for ``rank`` and return the positions that are ready to merge."""
        left, right = self._merges.pairs[rank].tolist()
        pos = np.concatenate(self._index.pop(rank))
        pos = pos[
            (self._tokens[pos] == left) & (self._tokens[self._next[pos]] == right)
        ]
        if len(pos) > 1 and rank in self._merges.out_of_order:
            pos.sort()
            is_leftmost = (
                np.diff(np.searchsorted(self._offsets, pos, "right"), prepend=0) > 0
            )
            self._index_pairs(pos[~is_leftmost])
            return pos[is_leftmost]
        if (
            len(pos) > 1 and left == right
        ):  # Runs of a repeated token are paired left to right.
            pos.sort()
            indices = np.arange(len(pos))
            overlaps = np.append(False, self._next[pos[:-1]] == pos[1:])
            return pos[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        return pos

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        self._tokens[positions], self._tokens[right_positions] = rank, _NULL_SENTINEL
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        self._index_pairs(np.union1d(self._previous[positions], positions))

    def _index_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self._next[positions] != _NULL_SENTINEL]
        ranks = self._merges.rank_of(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NULL_SENTINEL)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                heapq.heappush(self._waiting, rank)
            self._index.setdefault(rank, []).append(positions[start:end])


def _split_before_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = map(bytes.__add__, parts, parts[1:])
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
