"""NumPy utilities for sorted keys, spans and hashes."""

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C13


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated positions of the half-open spans."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group, and return the sorted groups, starts and ends."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each group past the previous one so that a single running maximum works for all groups.
    group_offsets = np.cumsum(run_start_mask(groups)) * (int(ends.max(initial=0)) + 1)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    return (
        groups[is_new_span],
        starts[is_new_span],
        np.maximum.reduceat(ends, np.flatnonzero(is_new_span)),
    )


def outside_spans_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions not covered by any span. Spans must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the ``query_keys`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, query_keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matches = in_bounds[sorted_keys[positions[in_bounds]] == query_keys[in_bounds]]
    return matches, positions[matches]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_MULTIPLIER)
    return values ^ (values >> 29)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols, computed by repeated width doubling."""
    symbols = symbols.astype(np.uint64, copy=False)
    if len(symbols) < width:
        return symbols[:0]
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(_MULTIPLIER, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_MULTIPLIER) + symbols[current_width:]
            current_width += 1
    return mix64(hashes)


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connected components, linking each node to its component's minimum."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        roots = find_roots(roots)
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
