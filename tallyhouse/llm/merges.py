"""Vectorised byte-pair encoding (BPE) using speculative matching and verification.

A token sequence is a word's encoding if and only if each token encodes as itself and each adjacent pair encodes as
that pair. The encoder proposes a greedy longest-prefix tokenization, checks all adjacent pairs, and falls back to
merging in rank order only for words that contain an invalid pair.

Words are concatenated into one array of *symbols*, their single-byte tokens. Results use a *byte-aligned token array*
of the same length, which holds each token's id at its start position and -1 elsewhere.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

# Longer words are matched in chunks of this many bytes, and merged individually using a heap.
_LONG_WORD = 64


class Merges:
    """A BPE merge table, built from (left, right, merged) token rows in rank order."""

    def __init__(self, merges: np.ndarray, vocab_size: int) -> None:
        self._left, self._right, self._result = np.ascontiguousarray(merges.T)
        self._tokens = vocab_size
        self._never = len(merges)
        self._made_at = np.full(vocab_size, -1)
        self._made_at[self._result] = np.arange(len(merges))
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (
            len(np.unique(self._result)) < len(merges)
            or (max_part_ranks >= np.arange(len(merges))).any()
        ):
            raise ValueError(
                "every token must come from one merge, ranked after those of its parts"
            )
        self._pairs = pd.Index(self._left * vocab_size + self._right)
        self._trie_edges, self._trie_tokens = self._build_trie()

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact encoding of the words delimited by ``offsets`` as a byte-aligned token array."""
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        chunk_starts = np.flatnonzero(
            (np.arange(len(symbols)) - offsets[word_ids]) % _LONG_WORD == 0
        )
        encoded = self.propose(symbols, chunk_starts)

        starts = np.flatnonzero(encoded >= 0)
        same_word = word_ids[starts[:-1]] == word_ids[starts[1:]]
        left_starts = starts[:-1][same_word]
        right_starts = starts[1:][same_word]
        is_invalid = np.zeros(len(lengths), bool)
        is_invalid[
            word_ids[
                left_starts[
                    ~self.compatible(encoded[left_starts], encoded[right_starts])
                ]
            ]
        ] = True

        positions = np.flatnonzero((is_invalid & (lengths <= _LONG_WORD))[word_ids])
        self._merge_together(
            encoded, positions, symbols[positions], word_ids[positions]
        )
        for word in np.flatnonzero(is_invalid & (lengths > _LONG_WORD)):
            encoded[offsets[word] : offsets[word + 1]] = self._merge_alone(
                symbols[offsets[word] : offsets[word + 1]]
            )
        return encoded

    def propose(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return greedy longest matches as a byte-aligned token array, traversing the trie for all chunks at once."""
        encoded = np.full(len(symbols), -1)
        stops = np.append(starts, len(symbols))[1:]
        pos = ends = starts
        nodes = np.zeros_like(starts)
        while len(starts):
            nodes = (
                self._trie_edges.get_indexer(nodes * self._tokens + symbols[pos]) + 1
            )
            pos, tokens = pos + 1, self._trie_tokens[nodes]
            matched = tokens >= 0
            encoded[starts[matched]] = tokens[matched]
            ends = np.where(matched, pos, ends)
            restart = (nodes == 0) | (pos == stops)
            starts, pos, nodes = (
                np.where(restart, ends, starts),
                np.where(restart, ends, pos),
                np.where(restart, 0, nodes),
            )
            active = np.flatnonzero(starts < stops)
            starts, stops, pos, ends, nodes = (
                values[active] for values in (starts, stops, pos, ends, nodes)
            )
        return encoded

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None
    ) -> np.ndarray:
        """Check, for each token pair, that no merge (ranked before ``until``) would cross the token boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the pair spanning the
        boundary must not take priority over the merge just undone. Ties in rank go to the leftmost pair.
        """
        result, rows = np.ones(len(left), bool), np.arange(len(left))
        until = self._never if until is None else until
        while len(rows):
            crosses_boundary = self._ranks(left, right) < until
            result[rows[crosses_boundary]] = False
            left_rank, right_rank = self._made_at[left], self._made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            rows, left, right, left_rank, right_rank = (
                values[active] for values in (rows, left, right, left_rank, right_rank)
            )
            undo_left = left_rank > right_rank
            until = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return result

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._tokens + right)
        return np.where(ranks < 0, self._never, ranks)

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode as themselves.

        Return the edge index, where edge ``n`` leads to node ``n + 1``, and each node's token id (-1 if none).
        """
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        edges = {token: node for node, token in enumerate(token_symbols, 1)}
        token_nodes = dict(edges)
        is_valid = self.compatible(
            self._left, self._right, until=np.arange(self._never)
        )
        for left, right, token in np.stack(
            [self._left, self._right, self._result], axis=1
        )[is_valid].tolist():
            if left in token_symbols and right in token_symbols:
                node = token_nodes[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * self._tokens + symbol, len(edges) + 1
                    )
                token_symbols[token], token_nodes[token] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        tokens = np.full(len(edges) + 1, -1)
        tokens[list(token_nodes.values())] = list(token_nodes)
        return pd.Index(np.fromiter(edges, np.int64)), tokens

    def _merge_together(
        self,
        encoded: np.ndarray,
        positions: np.ndarray,
        ids: np.ndarray,
        word_ids: np.ndarray,
    ) -> None:
        """Re-encode short words in place in ``encoded``. Each pass applies every word's lowest-rank merge, if any."""

        def get_pair_ranks(idx: np.ndarray) -> np.ndarray:
            next_idx = np.minimum(idx + 1, len(ids) - 1)
            has_pair = (word_ids[next_idx] == word_ids[idx]) & (next_idx > idx)
            return np.where(has_pair, self._ranks(ids[idx], ids[next_idx]), self._never)

        encoded[positions] = ids
        ranks = get_pair_ranks(np.arange(len(ids)))
        lengths = np.diff(np.flatnonzero(np.diff(word_ids, prepend=-1, append=-1)))
        while len(ids):
            min_keys = np.minimum.reduceat(
                ranks * len(ids) + np.arange(len(ids)), np.cumsum(lengths) - lengths
            )
            has_merge = min_keys < self._never * len(ids)
            rank, idx = np.divmod(min_keys[has_merge], len(ids))
            encoded[positions[idx]] = ids[idx] = self._result[rank]
            encoded[positions[idx + 1]] = ranks[idx] = ranks[idx - 1] = -1
            active = np.repeat(has_merge, lengths)
            active[idx + 1] = False
            active, lengths = np.flatnonzero(active), lengths[has_merge] - 1
            positions, ids, word_ids, ranks = (
                values[active] for values in (positions, ids, word_ids, ranks)
            )
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = get_pair_ranks(stale)

    def _merge_alone(self, symbols: np.ndarray) -> list[int]:
        """Encode one long word as a byte-aligned token array, in roughly linear time."""
        ids = symbols.tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or ids[pos] < 0 or next_pos[pos] == len(ids):
                return self._never
            return self._rank_of_pair.get(
                ids[pos] * self._tokens + ids[next_pos[pos]], self._never
            )

        heap = sorted(
            zip(
                self._ranks(symbols[:-1], symbols[1:]).tolist(),
                range(len(ids) - 1),
                strict=True,
            )
        )
        while heap and heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                ids[pos], ids[next_pos[pos]] = int(self._result[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        return ids
