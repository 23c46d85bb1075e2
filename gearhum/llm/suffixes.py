"""Per-task suffix operations: anchor selection, suffix sorting and longest previous factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gearhum.llm.arrays import find_run_starts

_BLOCK_SUFFIXES = 1 << 15
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def anchored_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, anchor_bytes: int, seed: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group each text's suffixes of at least ``depth`` bytes into runs that share an anchor.

    The anchor is a minimizer: the smallest hash of any ``anchor_bytes``-byte window in a suffix's
    first ``depth`` bytes, so suffixes with that prefix in common share it. A run covers
    ``suffixes`` consecutive suffixes of text ``row``, starting at offset ``at``. ``hits`` is
    greater than one if the anchor recurs within the run.
    """
    window_size = depth - anchor_bytes + 1
    pos_bits = (_BLOCK_SUFFIXES + depth).bit_length()
    positions = np.arange(_BLOCK_SUFFIXES + depth, dtype=np.uint64)
    boundaries = np.union1d(offsets, offsets - depth + 1)
    for block_start in range(0, len(data) - depth + 1, _BLOCK_SUFFIXES):
        hashes = _rolling_hashes(
            data[block_start : block_start + _BLOCK_SUFFIXES + depth - 1],
            anchor_bytes,
            seed,
        )
        minimizers = _sliding_min(
            hashes >> pos_bits << pos_bits | positions[: len(hashes)], window_size
        )
        block_boundaries = boundaries[
            slice(
                *np.searchsorted(
                    boundaries, [block_start, block_start + len(minimizers)]
                )
            )
        ]
        starts = np.union1d(find_run_starts(minimizers), block_boundaries - block_start)
        sizes = np.diff(starts, append=len(minimizers))
        rows = np.searchsorted(offsets, block_start + starts, "right") - 1
        is_long_enough = block_start + starts + depth <= offsets[rows + 1]
        starts = starts[is_long_enough]
        sizes = sizes[is_long_enough]
        rows = rows[is_long_enough]
        anchors = hashes[minimizers[starts] % (1 << pos_bits)].view(np.int64)
        run_starts = find_run_starts(rows, anchors)
        yield {
            "row": rows[run_starts],
            "at": block_start + starts[run_starts] - offsets[rows[run_starts]],
            "suffixes": np.add.reduceat(sizes, run_starts),
            "anchor": anchors[run_starts],
            "hits": np.diff(run_starts, append=len(starts)),
        }


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest match with an earlier suffix.

    ``starts`` lists the suffixes from earliest to latest, and lengths are capped at ``depth``.
    The best earlier match is the nearest suffix with a smaller position on either side in the
    suffix array.
    """
    suffix_array, lcp = _build_suffix_array(data, starts, depth)
    left_lcp, left_source = _nearest_smaller(suffix_array, lcp)
    right_lcp, right_source = (
        result[::-1] for result in _nearest_smaller(suffix_array[::-1], lcp[::-1])
    )
    lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(left_lcp, right_lcp)
    sources[suffix_array] = np.where(left_lcp >= right_lcp, left_source, right_source)
    return lengths, sources


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the suffix array and longest common prefix (LCP) array, up to ``depth`` bytes."""
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(keys).to_numpy().astype(np.int32)
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = mismatches.argmax(axis=1).astype(np.int32)
    lcp[~mismatches[np.arange(len(lcp)), lcp]] = depth
    return suffix_array, lcp


def _nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP with the nearest preceding smaller position, and that position.

    Uses vectorized binary lifting, skipping blocks of 2^k greater positions, largest first.
    """
    min_positions = np.concatenate(([-1], positions), dtype=np.int32)
    min_lcp = np.concatenate(([0, 0], lcp), dtype=np.int32)
    lengths = min_lcp[1:].copy()
    cursors = np.arange(len(positions))
    sparse_table = []
    for level in range(len(positions).bit_length()):
        sparse_table.append((1 << level, min_positions, min_lcp))
        min_positions = _double_min_window(min_positions, 1 << level)
        min_lcp = _double_min_window(min_lcp, 1 << level)
    for width, min_positions, min_lcp in reversed(sparse_table):
        active = np.flatnonzero(min_positions[cursors] > positions)
        lengths[active] = np.minimum(lengths[active], min_lcp[cursors[active]])
        cursors[active] -= width
    return lengths, min_positions[cursors]


def _double_min_window(minima: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate((minima[:width], np.minimum(minima[width:], minima[:-width])))


def _rolling_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every ``length``-byte window by repeatedly combining the hashes of shorter windows."""
    span = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    multiplier = np.uint64(_ODD_MULTIPLIER + 2 * seed)
    hashes = words.astype(np.uint64) * multiplier
    while span < length:
        step = min(span, length - span)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= multiplier
        hashes, span = mixed, span + step
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
