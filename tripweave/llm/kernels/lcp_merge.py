"""Front coding of sorted string runs, and a k-way merge using a longest common prefix (LCP) aware loser tree.

Based on Ng and Kakehi (2008), and Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tripweave.llm.kernels.arrays import lengths_to_offsets
from tripweave.llm.kernels.texts import PackedTexts

# Sentinel LCP for an exhausted run, which makes it lose every comparison.
_EXHAUSTED = -1


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)


def slice_rows(
    strings: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> PackedTexts:
    """Extract ``strings[i, starts[i]:ends[i]]`` for each row ``i`` of a byte matrix."""
    columns = np.arange(strings.shape[1])
    return PackedTexts(
        strings[(columns >= starts[:, None]) & (columns < ends[:, None])],
        lengths_to_offsets(ends - starts),
    )


def front_encode(
    strings: np.ndarray, lengths: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, PackedTexts]:
    """Encode each sorted string as its LCP length with the previous string in its run, and the remaining suffix."""
    lcps = np.minimum(
        common_prefix_lengths(strings), np.minimum(lengths, np.roll(lengths, 1))
    )
    lcps[is_run_start] = 0
    return lcps, slice_rows(strings, lcps, lengths)


def _compare_with_lcp(left: bytes, right: bytes, known_lcp: int) -> tuple[bool, int]:
    """Return whether ``left <= right`` and their LCP length, skipping the first ``known_lcp`` bytes."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    if not diff_bits:
        return len(left) == end, end
    lcp = end - (diff_bits.bit_length() + 7) // 8
    return left[lcp] < right[lcp], lcp


def merge_runs(
    lcps: Sequence[int], suffixes: Sequence[bytes], run_offsets: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Merge non-empty front-coded runs, yielding each string's index and its LCP length with the previous output.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Along the path of
    the last emitted string, all LCPs are relative to that string, as is the front coding of its successor.
    Of two strings, the one with the longer LCP is the smaller. Bytes are compared only on a tie, and then
    only beyond the common prefix.
    """
    cursors = list(run_offsets[:-1])
    ends = run_offsets[1:]
    heads = [suffixes[cursor] for cursor in cursors]
    if not (n_runs := len(heads)):
        return
    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        left_wins, loser_lcps[node] = _compare_with_lcp(heads[left], heads[right], 0)
        winners[node], losers[node] = (left, right) if left_wins else (right, left)

    run, lcp = winners[1], 0
    while lcp != _EXHAUSTED:
        yield cursors[run], lcp
        cursor = cursors[run] = cursors[run] + 1
        if cursor < ends[run]:
            lcp = lcps[cursor]
            heads[run] = heads[run][:lcp] + suffixes[cursor]
        else:
            lcp = _EXHAUSTED
        node = run + n_runs
        while node := node >> 1:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = node_lcp, lcp
            elif node_lcp == lcp != _EXHAUSTED:
                run_wins, loser_lcps[node] = _compare_with_lcp(
                    heads[run], heads[losers[node]], lcp
                )
                if not run_wins:
                    run, losers[node] = losers[node], run
