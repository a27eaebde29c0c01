"""Count the words of short fields that are covered by n-grams shared with a span of another text."""

from collections.abc import Sequence

import numpy as np

from tripweave.llm.kernels.arrays import (
    expand_spans,
    search_sorted_keys,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)

_NGRAMS_PER_BATCH = 1 << 17


class NgramOverlap:
    """An n-gram index over one or more fields of hashed words. A field shorter than ``ngram_size`` must match fully."""

    def __init__(self, fields: Sequence[np.ndarray], ngram_size: int):
        widths = [max(1, min(ngram_size, len(field))) for field in fields]
        ngrams = list(map(window_hashes, fields, widths))
        self._widths = np.array(widths)
        self._bounds = lengths_to_offsets(list(map(len, ngrams)))
        self._known, self._ngrams = np.unique(
            np.concatenate(ngrams), return_inverse=True
        )

    def words_found(
        self,
        fields: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """For each ``i``, count the words of field ``fields[i]`` covered by n-grams in ``words[starts[i]:ends[i]]``."""
        widths = self._widths[fields]
        ngram_starts = self._bounds[fields]
        ngram_ends = self._bounds[fields + 1]
        start_limits = np.maximum(starts, ends - widths + 1)
        occurrences = self._sightings(words, widths, starts, start_limits)
        is_present = np.zeros(len(self._known) + 1, bool)
        is_present[occurrences >> 32] = True

        counts = np.zeros(len(fields), np.int64)
        is_batch_start = run_start_mask(
            lengths_to_offsets(ngram_ends - ngram_starts)[:-1] // _NGRAMS_PER_BATCH
        )
        for batch in np.split(np.arange(len(fields)), np.flatnonzero(is_batch_start))[
            1:
        ]:
            positions = expand_spans(ngram_starts[batch], ngram_ends[batch])
            rows = np.repeat(batch, ngram_ends[batch] - ngram_starts[batch])
            candidates = np.flatnonzero(is_present[self._ngrams[positions]])
            positions = positions[candidates]
            rows = rows[candidates]
            keys = self._ngrams[positions] << 32
            in_span = (
                occurrences[np.searchsorted(occurrences, keys + starts[rows])]
                < keys + start_limits[rows]
            )
            positions = positions[in_span]
            rows = rows[in_span]
            gaps = np.where(
                run_start_mask(rows), widths[rows], np.diff(positions, prepend=0)
            )
            np.add.at(counts, rows, np.minimum(gaps, widths[rows]))
        return counts

    def _sightings(
        self,
        words: np.ndarray,
        widths: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return sorted ``ngram_id << 32 | position`` keys for indexed n-grams that start in the spans.

        The last key is a sentinel that is larger than all the others.
        """
        widths, starts, ends = merge_spans(widths, starts, ends)
        occurrences = [np.array([len(self._known) << 32])]
        for width in np.unique(widths).tolist():
            positions = expand_spans(starts[widths == width], ends[widths == width])
            matched, ngram_ids = search_sorted_keys(
                self._known, window_hashes(words, width)[positions]
            )
            occurrences.append(ngram_ids << 32 | positions[matched])
        return np.sort(np.concatenate(occurrences))
