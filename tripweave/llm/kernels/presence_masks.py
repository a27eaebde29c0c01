"""Inverted index construction for segments of a few thousand texts, and top-k search using term presence masks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripweave.llm.kernels.arrays import (
    search_sorted_keys,
    lengths_to_offsets,
    run_start_mask,
)
from tripweave.llm.kernels.texts import PackedTexts, iter_text_chunks

# Maps each byte to its lowercase form, or to 0 if it is a term separator (any non-alphanumeric ASCII byte).
_TERM_BYTES = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)

# A segment has at most 2 ** 16 documents.
DOC_INDEX_BITS = 16

_INVERSION_BATCH_BYTES = 1 << 20
_WORD_BITS = 64
# Masks are re-encoded as dense IDs after this many terms, so they fit in 64 bits for a query of any length.
_TERMS_PER_ENCODING_PASS = 40
_INITIAL_MASK_COUNT = 32
_LOOKUPS_PER_BATCH = 1 << 20


class TermLists(NamedTuple):
    """Tokenized texts: term IDs (``numbers``) into ``vocabulary`` in text order, and each text's term count."""

    vocabulary: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


def build_term_lists(texts: pa.Array) -> TermLists:
    """Tokenize texts into dictionary-encoded terms. Terms are compared by their bytes, not by hash."""
    terms, lengths = [], []
    for chunk in map(PackedTexts.of, iter_text_chunks(texts)):
        data = _TERM_BYTES.take(chunk.data)
        starts, ends, offsets = chunk.tokens(data != 0)
        terms.append(
            PackedTexts(data[data != 0], lengths_to_offsets(ends - starts)).to_arrow()
        )
        lengths.append(np.diff(offsets))
    encoded = pa.concat_arrays(terms).dictionary_encode()
    return TermLists(
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        np.concatenate(lengths),
    )


class Postings(NamedTuple):
    """Concatenated posting lists, in ``vocabulary`` order.

    ``holders`` is each term's document frequency, which is the length of its list. ``places`` holds the document
    indices, ascending within each list, and ``counts`` the corresponding term frequencies.
    """

    vocabulary: pa.Array
    holders: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def build_postings(texts: pa.ChunkedArray) -> tuple[Postings, np.ndarray]:
    """Return the postings for a segment's texts and the term count of each text.

    Raw term occurrences use many times more memory than postings, so they are aggregated one batch at a time.
    """
    vocabularies = []
    keys = []
    counts = []
    lengths = []
    n_texts = 0
    for batch in (
        batch
        for chunk in texts.chunks
        for batch in iter_text_chunks(chunk, _INVERSION_BATCH_BYTES)
    ):
        terms = build_term_lists(batch)
        doc_indices = np.repeat(np.arange(n_texts, n_texts + len(batch)), terms.lengths)
        unique_keys, term_freqs = np.unique(
            terms.numbers.astype(np.int64) << DOC_INDEX_BITS | doc_indices,
            return_counts=True,
        )
        vocabularies.append(terms.vocabulary)
        keys.append(unique_keys)
        counts.append(term_freqs.astype(np.uint32))
        lengths.append(terms.lengths)
        n_texts += len(batch)

    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    id_maps = np.split(
        merged.indices.to_numpy(),
        np.cumsum([len(vocabulary) for vocabulary in vocabularies])[:-1],
    )
    for batch_keys, id_map in zip(keys, id_maps):
        batch_keys[:] = id_map[batch_keys >> DOC_INDEX_BITS].astype(
            np.int64
        ) << DOC_INDEX_BITS | batch_keys.astype(np.uint16)
    keys = np.concatenate(keys)
    doc_freqs = np.bincount(keys >> DOC_INDEX_BITS)
    order = np.argsort(keys)
    postings = Postings(
        merged.dictionary,
        doc_freqs,
        keys.astype("<u2")[order],
        np.concatenate(counts)[order],
    )
    return postings, np.concatenate(lengths)


class BitmapSearcher:
    """Top-k search over the postings of a set of terms in one segment, using a document bitmap per term."""

    def __init__(
        self,
        n_documents: int,
        holders: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
    ):
        """Build the bitmaps from concatenated posting lists, where term ``t`` has ``holders[t]`` postings.

        Each posting has a document index in ``places``, ascending within its list, and a score in ``impacts``.
        """
        self._lanes = -(-n_documents // _WORD_BITS) * _WORD_BITS
        self._keys = np.repeat(np.arange(len(holders)) * self._lanes, holders) + places
        self._gains = impacts
        self._maxima = np.maximum.reduceat(impacts, lengths_to_offsets(holders)[:-1])
        word_ids, lanes = np.divmod(self._keys, _WORD_BITS)
        word_starts = np.flatnonzero(run_start_mask(word_ids))
        self._bitmaps = np.zeros((len(holders), self._lanes // _WORD_BITS), "<u8")
        self._bitmaps.ravel()[word_ids[word_starts]] = np.bitwise_or.reduceat(
            np.uint64(1) << lanes.astype(np.uint64), word_starts
        )

    def _masks(self, term_ids: np.ndarray, min_score: int) -> tuple[np.ndarray, ...]:
        """Group documents by which of the terms they contain, pruning groups that cannot reach ``min_score``.

        Each term's bitmap splits every group in two. A group is stored as the nonzero words of its bitmap.
        For each such word, the result holds the group's presence mask, its score upper bound, the word's index
        and its bits.
        """
        bits = np.bitwise_or.reduce(self._bitmaps[term_ids])
        word_ids = np.flatnonzero(bits)
        bits = bits[word_ids]
        masks = np.zeros_like(word_ids)
        upper_bounds = np.full_like(word_ids, self._maxima[term_ids].sum())
        for n_processed, term_id in enumerate(
            term_ids[np.argsort(-self._maxima[term_ids])].tolist(), start=1
        ):
            present = bits & self._bitmaps[term_id][word_ids]
            absent = bits ^ present
            reduced_bounds = upper_bounds - self._maxima[term_id]
            with_term = present.nonzero()[0]
            without_term = (absent * (reduced_bounds >= min_score)).nonzero()[0]
            parents = np.concatenate([with_term, without_term])
            bits = np.concatenate([present[with_term], absent[without_term]])
            upper_bounds = np.concatenate(
                [upper_bounds[with_term], reduced_bounds[without_term]]
            )
            word_ids = word_ids[parents]
            masks = masks[parents] << 1
            masks[: len(with_term)] |= 1
            if not len(word_ids):
                break
            if n_processed % _TERMS_PER_ENCODING_PASS == 0:
                masks = np.unique(masks, return_inverse=True)[1]
        return masks, upper_bounds, word_ids, bits

    def scores(self, term_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the exact scores of the documents whose indices are in ``places``."""
        totals = np.zeros(len(places), np.int64)
        for term_batch in np.array_split(
            term_ids, len(term_ids) * len(places) // _LOOKUPS_PER_BATCH + 1
        ):
            matched, posting_ids = search_sorted_keys(
                self._keys, np.add.outer(term_batch * self._lanes, places).ravel()
            )
            np.add.at(totals, matched % len(places), self._gains[posting_ids])
        return totals

    def best(
        self, term_ids: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the documents that rank in the top k, including ties with the k-th score.

        ``top_scores`` holds the k best scores found elsewhere, with 1 for each unfilled rank.
        Masks are evaluated by descending upper bound, until the next one cannot reach the k-th score.
        """
        masks, upper_bounds, word_ids, bits = self._masks(term_ids, top_scores.min())
        order = np.lexsort((masks, -upper_bounds))
        starts = np.append(np.flatnonzero(run_start_mask(masks[order])), len(order))
        doc_indices = word_ids[:0]
        scores = word_ids[:0]
        n_processed = 0
        while (
            starts[n_processed] < len(order)
            and upper_bounds[order[starts[n_processed]]] >= top_scores.min()
        ):
            end = min(2 * n_processed + _INITIAL_MASK_COUNT, len(starts) - 1)
            batch = order[starts[n_processed] : starts[end]]
            n_processed = end
            set_bits = np.flatnonzero(
                np.unpackbits(bits[batch].view(np.uint8), bitorder="little")
            )
            candidates = np.sort(
                word_ids[batch][set_bits // _WORD_BITS] * _WORD_BITS
                + set_bits % _WORD_BITS
            )
            exact_scores = self.scores(term_ids, candidates)
            top_scores = np.sort(np.concatenate([top_scores, exact_scores]))[
                -len(top_scores) :
            ]
            doc_indices = np.concatenate([doc_indices, candidates])
            scores = np.concatenate([scores, exact_scores])
        return (
            doc_indices[scores >= top_scores.min()],
            scores[scores >= top_scores.min()],
        )
