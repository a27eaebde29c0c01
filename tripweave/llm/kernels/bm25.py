"""A BM25 inverted index that finds all entries reaching a score threshold with block-max WAND (Ding and Suel 2011).

Blocks are ranges of entry IDs shared by all terms, as in Dimopoulos, Nepomnyachiy and Suel (2013). A *list*
is one term's postings within one block, and a *cell* is a (query, block) pair. The block-max test is vectorized
over many cells, and the cursors of all cells that pass it advance in lockstep.

The most frequent terms of a block cannot bring an entry to the threshold on their own (Turtle and Flood 1995). The
test assumes that these *optional* (non-essential) lists match, so a stop word does not make a query scan every block.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tripweave.llm.kernels.arrays import (
    expand_spans,
    search_sorted_keys,
    lengths_to_offsets,
    run_start_mask,
)
from tripweave.llm.kernels.texts import positions_to_rows, full_window_mask

K1 = 1.2
B = 0.75

_ENTRIES_PER_BLOCK = 4
_CELLS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9

# Limit on the summed max scores of a block's optional lists, as a fraction of the threshold. Must be below 1.
_OPTIONAL_SHARE = 0.25


class TermStatistics(NamedTuple):
    """Corpus-wide entry count, mean entry length and document frequency (``holding``) of each term in sorted order."""

    n_entries: int
    mean_length: float
    holding: np.ndarray


def _min_window_scores(
    posting_ids: np.ndarray, weights: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each entry's minimum score over windows of ``window_size`` terms, or 1 if it has no full window.

    ``posting_ids`` holds the posting index for every term position in the concatenated entries.
    """
    positions = np.arange(len(posting_ids))
    order = np.argsort(posting_ids, kind="stable")
    # Distance to the previous occurrence of the same term, since a term counts only once per window.
    gaps = np.empty_like(positions)
    gaps[order] = np.where(
        run_start_mask(posting_ids[order]), window_size, np.diff(order, prepend=0)
    )
    offsets = lengths_to_offsets(lengths)
    starts = positions[full_window_mask(offsets, window_size)]
    scores = sum(
        weights[posting_ids[starts + step]] * (gaps[starts + step] > step)
        for step in range(window_size)
    )
    min_scores = np.ones(len(lengths))
    np.minimum.at(min_scores, positions_to_rows(offsets, starts), scores)
    return min_scores


class Bm25Index:
    """An index over entries of hashed terms. Scores are normalized by the entry's self-score, so they are at most 1."""

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        threshold: float,
        window_size: int | None = None,
        statistics: TermStatistics | None = None,
    ):
        """Index one or more non-empty arrays of term hashes for searches at a positive ``threshold``.

        If ``window_size`` is set, each entry's threshold is lowered until any window of that many consecutive terms
        reaches it. When indexing one shard of a corpus, pass global ``statistics`` to score as a single index would.
        """
        if threshold <= 0:
            raise ValueError("the threshold must be positive")
        n_local = len(entries)
        lengths = np.array([len(entry) for entry in entries])
        self.vocabulary, token_ids = np.unique(
            np.concatenate(entries), return_inverse=True
        )
        occurrences = token_ids * n_local + np.repeat(np.arange(n_local), lengths)
        postings, posting_ids, term_freqs = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        term_ids, entry_ids = np.divmod(postings, n_local)
        n_entries, mean_length, doc_freqs = statistics or (
            n_local,
            lengths.mean(),
            np.bincount(term_ids),
        )
        doc_freqs = doc_freqs[term_ids]
        idf = np.log1p((n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * lengths[entry_ids] / mean_length))
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]
        min_scores = (
            _min_window_scores(posting_ids, weights, lengths, window_size)
            if window_size
            else np.ones(n_local)
        )
        # Boosting an entry's weights is equivalent to lowering its threshold, so all entries can share one threshold.
        self._threshold = threshold
        self._boosts = np.maximum(1, threshold / min_scores * (1 + _ROUNDING_TOLERANCE))
        self._weights = weights * self._boosts[entry_ids]

        blocks, self._places = np.divmod(entry_ids, _ENTRIES_PER_BLOCK)
        list_starts = np.flatnonzero(run_start_mask(term_ids, blocks))
        self._blocks = (n_local - 1) // _ENTRIES_PER_BLOCK + 1
        self._list_bounds = np.append(list_starts, len(postings))
        self._list_terms = term_ids[list_starts]
        self._list_blocks = blocks[list_starts]
        self._list_maxima = np.maximum.reduceat(self._weights, list_starts)
        self._set_optional_lists_aside(doc_freqs[list_starts])

    def _set_optional_lists_aside(self, doc_freqs: np.ndarray) -> None:
        """Split the lists into optional lists, indexed by block, and essential lists, indexed by term."""
        order = np.lexsort((-doc_freqs, self._list_blocks))
        blocks = self._list_blocks[order]
        prefix_sums = np.concatenate([[0], np.cumsum(self._list_maxima[order])])
        is_optional = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(blocks, blocks)]
            <= _OPTIONAL_SHARE * self._threshold
        )
        self._optional, self._essential = order[is_optional], np.sort(
            order[~is_optional]
        )
        self._block_optional = lengths_to_offsets(
            np.bincount(blocks[is_optional], minlength=self._blocks)
        )
        self._optional_sums = np.bincount(
            blocks[is_optional], self._list_maxima[self._optional], self._blocks
        )
        essential_terms = self._list_terms[self._essential]
        self._term_essential = lengths_to_offsets(
            np.bincount(essential_terms, minlength=len(self.vocabulary))
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, entry IDs and scores of all matches that reach the threshold.

        The inputs pair query IDs with indices into ``vocabulary``, in any order. A term counts once per query.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[run_start_mask(pairs)]
        queries_per_batch = max(1, _CELLS_PER_BATCH // self._blocks)
        hits = [(pairs[:0], pairs[:0], np.zeros(0))]
        for batch in np.split(
            pairs, np.flatnonzero(run_start_mask((pairs >> 32) // queries_per_batch))
        )[1:]:
            first_query = batch[0] >> 32
            cells, cell_indices, list_ids = self._promising_cells(
                batch - (first_query << 32)
            )
            for hit_indices, positions, scores in self._walk(
                len(cells), cell_indices, list_ids
            ):
                batch_queries, blocks = np.divmod(cells[hit_indices], self._blocks)
                entry_ids = blocks * _ENTRIES_PER_BLOCK + positions
                hits.append(
                    (
                        first_query + batch_queries,
                        entry_ids,
                        scores / self._boosts[entry_ids],
                    )
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _promising_cells(
        self, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cells that pass the block-max test, then the cell index and ID of each list their queries use."""
        term_ids = pairs & 0xFFFFFFFF
        starts = self._term_essential[term_ids]
        ends = self._term_essential[term_ids + 1]
        essential = self._essential[expand_spans(starts, ends)]
        list_cells = (
            np.repeat((pairs >> 32) * self._blocks, ends - starts)
            + self._list_blocks[essential]
        )
        upper_bounds = np.bincount(
            list_cells,
            self._list_maxima[essential],
            ((pairs[-1] >> 32) + 1) * self._blocks,
        )
        is_candidate = (
            upper_bounds.reshape(-1, self._blocks) + self._optional_sums
            >= self._threshold
        ).ravel()
        cells = np.flatnonzero(is_candidate)
        selected = np.flatnonzero(is_candidate[list_cells])

        query_ids, blocks = np.divmod(cells, self._blocks)
        starts = self._block_optional[blocks]
        ends = self._block_optional[blocks + 1]
        optional = self._optional[expand_spans(starts, ends)]
        cell_indices = np.repeat(np.arange(len(cells)), ends - starts)
        matched, _ = search_sorted_keys(
            pairs, query_ids[cell_indices] << 32 | self._list_terms[optional]
        )
        cell_indices = np.concatenate(
            [np.searchsorted(cells, list_cells[selected]), cell_indices[matched]]
        )
        return (
            cells,
            cell_indices,
            np.concatenate([essential[selected], optional[matched]]),
        )

    def _walk(
        self, n_cells: int, cell_indices: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per list, yielding each step's hits as cell indices, in-block positions and scores.

        A cell's pivot is the first entry at which the summed max scores of the cursors up to it reach the threshold.
        """
        cursors = self._list_bounds[list_ids]
        while len(cursors):
            slots = self._places[cursors] * n_cells + cell_indices
            upper_bounds = np.bincount(
                slots, self._list_maxima[list_ids], _ENTRIES_PER_BLOCK * n_cells
            )
            pivots = (
                upper_bounds.reshape(_ENTRIES_PER_BLOCK, n_cells).cumsum(axis=0)
                < self._threshold
            ).sum(axis=0)
            active = np.flatnonzero(pivots[cell_indices] < _ENTRIES_PER_BLOCK)
            cell_indices, list_ids, cursors = self._skip_to(
                pivots, cell_indices[active], list_ids[active], cursors[active]
            )
            scores = np.bincount(
                cell_indices,
                self._weights[cursors]
                * (self._places[cursors] == pivots[cell_indices]),
                n_cells,
            )
            hit_indices = np.flatnonzero(scores >= self._threshold)
            yield hit_indices, pivots[hit_indices], scores[hit_indices]
            cell_indices, list_ids, cursors = self._skip_to(
                pivots + 1, cell_indices, list_ids, cursors
            )

    def _skip_to(
        self,
        targets: np.ndarray,
        cell_indices: np.ndarray,
        list_ids: np.ndarray,
        cursors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance every cursor to or past its cell's target, and drop those that reach the end of their list."""
        cursors = cursors.copy()
        ends = self._list_bounds[list_ids + 1]
        targets = targets[cell_indices]
        lagging = np.flatnonzero(self._places[cursors] < targets)
        while len(lagging):
            cursors[lagging] += 1
            lagging = lagging[cursors[lagging] < ends[lagging]]
            lagging = lagging[self._places[cursors[lagging]] < targets[lagging]]
        remaining = np.flatnonzero(cursors < ends)
        return cell_indices[remaining], list_ids[remaining], cursors[remaining]
