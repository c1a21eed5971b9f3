"""Vectorized byte-pair encoding (BPE) using greedy tokenization followed by verification.

A token sequence is a word's BPE encoding if and only if every token and every adjacent pair
encodes to itself. A candidate encoding can therefore be verified pairwise, without merging.
Words and their encodings are ragged arrays: flat token ids and offsets.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from marketpanel.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    take_segments,
)

RaggedArray = tuple[np.ndarray, np.ndarray]

# Vectorized merging scans a word once per merge, so longer words use a heap instead.
_MAX_VECTORIZED_SYMBOLS = 128


class MergeTable:
    """A tokenizer's BPE merge rules, given as (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray, size: int) -> None:
        self.size, self.never = size, len(merges)
        self.left, self.right, self.merged = np.ascontiguousarray(merges.T)
        self.pairs = pd.Index(self.left * size + self.right)
        # Rank of the merge that produces each token; -1 for base symbols.
        self.birth = np.full(size, -1)
        self.birth[self.merged] = ranks = np.arange(self.never)
        max_input_ranks = np.maximum(self.birth[self.left], self.birth[self.right])
        if (self.birth[self.merged] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must come from one merge, of tokens made before it"
            )
        self._build_trie()

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Return the BPE encoding of each word. Words must be non-empty."""
        tokens, token_offsets = self.propose(symbols, offsets)
        word_ids = segment_ids(token_offsets)
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        limits = np.full(len(pair_idx), self.never)
        invalid_pairs = pair_idx[
            ~self.compatible(tokens[pair_idx], tokens[pair_idx + 1], limits)
        ]
        failed_words = np.flatnonzero(np.bincount(word_ids[invalid_pairs]))
        reencoded, reencoded_offsets = self.merge(
            *take_segments(symbols, offsets, failed_words)
        )
        segment_idx = np.arange(len(offsets) - 1)
        segment_idx[failed_words] = len(segment_idx) + np.arange(len(failed_words))
        all_offsets = np.concatenate(
            [token_offsets[:-1], token_offsets[-1] + reencoded_offsets]
        )
        return take_segments(
            np.concatenate([tokens, reencoded]), all_offsets, segment_idx
        )

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Tokenize each word left to right by greedy longest match."""
        token_at = np.full(len(symbols), -1)
        start, end = offsets[:-1], offsets[1:]
        # Long words are matched in chunks, which only makes verification more likely to fail.
        n_chunks = -((start - end) // _MAX_VECTORIZED_SYMBOLS)
        chunk_idx = concat_ranges(np.zeros_like(start), n_chunks)
        start = np.repeat(start, n_chunks) + chunk_idx * _MAX_VECTORIZED_SYMBOLS
        end = np.minimum(np.repeat(end, n_chunks), start + _MAX_VECTORIZED_SYMBOLS)
        while len(start):
            token_at[start], start = self._longest_match(symbols, start, end)
            start, end = start[start < end], end[start < end]
        token_starts = np.flatnonzero(token_at >= 0)
        return token_at[token_starts], np.searchsorted(token_starts, offsets)

    def _longest_match(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> RaggedArray:
        """Return the longest matching token at each start position, and its end position."""
        node = symbols[start]
        pos = start + 1
        active = np.arange(len(start))
        longest, match_end = node.copy(), pos.copy()
        while len(active):
            edge = self.edges.get_indexer(
                node * self.size + symbols.take(pos, mode="clip")
            )
            matched = np.flatnonzero((edge >= 0) & (pos < end))
            active = active[matched]
            edge = edge[matched]
            pos = pos[matched] + 1
            end = end[matched]
            node = self.size + edge
            token = self.edge_token[edge]
            terminal = np.flatnonzero(token >= 0)
            longest[active[terminal]], match_end[active[terminal]] = (
                token[terminal],
                pos[terminal],
            )
        return longest, match_end

    def compatible(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge ranked below `limit` crosses.

        The tokens' merges are undone in reverse rank order. At each step, the two subtokens at
        the boundary must not have been mergeable before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self.ranks(left, right) < limit
            is_compatible[active[crosses_boundary]] = False
            last_rank = np.maximum(self.birth[left], self.birth[right])
            keep = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            active = active[keep]
            left = left[keep]
            right = right[keep]
            last_rank = last_rank[keep]
            # Equal ranks merge left to right, so a boundary merge wins a tie with the right token.
            undo_right = self.birth[right] == last_rank
            left = np.where(undo_right, left, self.right[last_rank])
            right = np.where(undo_right, self.left[last_rank], right)
            limit = last_rank + undo_right
        return is_compatible

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(left * self.size + right)
        return np.where(indices < 0, self.never, indices)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Encode with standard BPE: repeatedly merge the leftmost pair with the lowest rank."""
        is_long = np.diff(offsets) > _MAX_VECTORIZED_SYMBOLS
        word_ids = segment_ids(offsets)
        in_short_word = ~is_long[word_ids]
        results = self._merge_in_step(symbols[in_short_word], word_ids[in_short_word])
        pair_ranks = (
            dict(zip(self.pairs.tolist(), range(self.never))) if is_long.any() else {}
        )
        for index in np.flatnonzero(is_long):
            merged = self._merge_by_heap(
                symbols[offsets[index] : offsets[index + 1]], pair_ranks
            )
            results.append((merged, np.full(len(merged), index)))
        tokens, word_ids = map(np.concatenate, zip(*results))
        lengths = np.bincount(word_ids, minlength=len(is_long))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(lengths)

    def _merge_in_step(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[RaggedArray]:
        """Apply one merge per word per pass, returning finished (tokens, word ids) batches."""
        results = [(tokens[:0], word_ids[:0])]
        rank = np.empty(len(tokens), np.int64)
        stale = np.ones(len(tokens), bool)
        while len(tokens):
            offsets = run_offsets(word_ids)
            pos = np.flatnonzero(stale[:-1])
            rank[pos] = self.ranks(tokens[pos], tokens[pos + 1])
            rank[offsets[1:] - 1] = self.never
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), offsets[:-1])
            can_merge = best >> 32 < self.never
            keep = np.repeat(can_merge, np.diff(offsets))
            results.append((tokens[~keep], word_ids[~keep]))
            pos = best[can_merge] & 0xFFFFFFFF
            tokens[pos], keep[pos + 1] = self.merged[rank[pos]], False
            stale = np.zeros(len(tokens), bool)
            stale[pos] = stale[pos - 1] = True
            keep = np.flatnonzero(keep)
            tokens = tokens[keep]
            word_ids = word_ids[keep]
            rank = rank[keep]
            stale = stale[keep]
        return results

    def _merge_by_heap(
        self, symbols: np.ndarray, pair_ranks: dict[int, int]
    ) -> np.ndarray:
        tokens, end = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == end:
                return self.never
            return pair_ranks.get(
                tokens[pos] * self.size + tokens[next_pos[pos]], self.never
            )

        heap = sorted(rank_at(pos) * end + pos for pos in range(end))
        while heap[0] < self.never * end:
            rank, pos = divmod(heapq.heappop(heap), end)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self.merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (max(prev_pos[pos], 0), pos):
                    heapq.heappush(heap, rank_at(changed_pos) * end + changed_pos)
        return np.array([token for token in tokens if token >= 0])

    def _build_trie(self) -> None:
        """Build a trie of the tokens that encode to themselves. A base symbol's id is its node id;
        edge e leads to node `size + e`."""
        valid = self.compatible(self.left, self.right, np.arange(self.never))
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self.birth < 0).tolist()
        }
        edges: dict[int, int] = {}
        token_by_edge: dict[int, int] = {}
        for left, right, token in np.stack([self.left, self.right, self.merged], 1)[
            valid
        ].tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = self.size + edges.setdefault(
                        node * self.size + symbol, len(edges)
                    )
                token_by_edge[node - self.size] = token
        self.edges = pd.Index(list(edges), dtype=np.int64)
        self.edge_token = np.array(
            [token_by_edge.get(edge, -1) for edge in range(len(edges))], np.int64
        )
