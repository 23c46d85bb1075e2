"""Apply byte-pair encoding (BPE) merges to batches of words."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from gearhum.llm.arrays import to_list_array, lengths_to_offsets, ranges

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_PARTS = 96


class MergeTable:
    """BPE merge rules as (left id, right id, merged id) rows. The row index is the merge rank."""

    def __init__(self, merges: np.ndarray):
        self._pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        self._merged = merges[:, 2].astype(np.int32)

    def apply(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge each word's tokens until no rule applies, lowest rank first, leftmost on ties."""
        tokens = tokens.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        new_lengths = lengths.copy()
        for word_indices, merged in self._merge_short(tokens, starts, lengths):
            tokens[starts[word_indices, None] + np.arange(merged.shape[1])] = merged
            new_lengths[word_indices] = merged.shape[1]
        for word_index in np.flatnonzero(lengths > SHORT_WORD_PARTS):
            merged = self._merge_long(
                tokens[offsets[word_index] : offsets[word_index + 1]]
            )
            tokens[starts[word_index] : starts[word_index] + len(merged)] = merged
            new_lengths[word_index] = len(merged)
        return to_list_array(
            tokens[ranges(starts, new_lengths)], lengths_to_offsets(new_lengths)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank. Unknown pairs wrap to the maximum uint32, so they rank last."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short(
        self, input_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield the indices and fully merged tokens of short words, grouped by token count.

        Words with the same token count form a matrix, with a contiguous array of their adjacent
        pair ranks. Each iteration merges the lowest-ranked pair in each row and recomputes the two
        neighbouring ranks. The rows, now one token shorter, are batched with words of that length.
        """
        max_len = int(lengths[lengths <= SHORT_WORD_PARTS].max(initial=1))
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for width in range(max_len, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = input_ids[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate((word_indices, new_indices))
            tokens = np.concatenate((tokens, new_tokens))
            ranks = np.concatenate(
                (ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:]))
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks < len(self._merged)
            yield word_indices[~can_merge], tokens[~can_merge]

            tokens = _delete_cells(tokens, can_merge, pos)
            ranks = _delete_cells(ranks, can_merge, pos)
            word_indices = word_indices[can_merge]
            pos = pos[can_merge]
            merged = self._merged[min_ranks[can_merge]]
            tokens[np.arange(len(pos)), pos] = merged
            rows = np.flatnonzero(pos > 0)
            ranks[rows, pos[rows] - 1] = self._ranks(
                tokens[rows, pos[rows] - 1], merged[rows]
            )
            rows = np.flatnonzero(pos < width - 2)
            ranks[rows, pos[rows]] = self._ranks(
                merged[rows], tokens[rows, pos[rows] + 1]
            )
        yield word_indices, tokens

    def _merge_long(self, input_ids: np.ndarray) -> list[int]:
        tokens, end = input_ids.tolist(), len(input_ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = self._ranks(input_ids[:-1], input_ids[1:])
        mergeable = np.flatnonzero(ranks < len(self._merged)).tolist()
        heap = sorted(
            (int(ranks[pos]), pos, tokens[pos], tokens[pos + 1]) for pos in mergeable
        )
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if (
                tokens[pos] != left
                or next_pos[pos] == end
                or tokens[next_pos[pos]] != right
            ):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if left_pos >= 0 and right_pos < end:
                    left, right = tokens[left_pos], tokens[right_pos]
                    if (pair := left << 32 | right) in self._pairs:
                        heapq.heappush(
                            heap, (self._pairs.get_loc(pair), left_pos, left, right)
                        )
        return [token for token in tokens if token is not None]


def _delete_cells(
    matrix: np.ndarray, row_mask: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the rows selected by ``row_mask``, dropping cell ``columns[i]`` from row ``i``."""
    width = matrix.shape[1]
    keep_mask = np.repeat(row_mask, width)
    keep_mask[np.arange(len(row_mask)) * width + columns] = False
    return matrix.ravel()[keep_mask].reshape(np.count_nonzero(row_mask), width - 1)
