"""Texts packed into a single byte array for vectorised tokenization and hashing with NumPy."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tripweave.llm.kernels.arrays import run_start_mask, mix64, window_hashes

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Chunk sizes chosen so that temporary arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_WINDOWS_PER_CHUNK = 1 << 15

_MAX_VECTORISED_TOKEN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenSpans(NamedTuple):
    """Token byte spans. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class PackedTexts(NamedTuple):
    """Texts concatenated into one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Pack a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def tokens(self, byte_classes: np.ndarray) -> TokenSpans:
        """Split each text into maximal runs of bytes of the same class. Class 0 marks delimiters, which are dropped."""
        is_boundary = np.append(run_start_mask(byte_classes), True)
        is_boundary[self.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]])
        starts = run_bounds[token_runs]
        return TokenSpans(
            starts, run_bounds[token_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def words(self) -> TokenSpans:
        """Split each text on ASCII whitespace."""
        return self.tokens(IS_WORD_BYTE.take(self.data))

    def strings(self, tokens: TokenSpans) -> pa.Array:
        """Return the bytes of each token as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([tokens.starts, tokens.ends]).ravel()]
        )
        return (
            PackedTexts(self.data, offsets)
            .to_arrow()
            .take(np.arange(1, len(offsets) - 1, 2))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            mix64(lengths.astype(np.uint64))
            ^ (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_TOKEN_BYTES, 8):
            remaining = lengths[pending] - offset
            next_bytes = (
                u64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ next_bytes)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(self.data[starts[index] : ends[index]])
        return hashes


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of a text column of about ``chunk_bytes`` each, without splitting any text."""
    starts = np.flatnonzero(
        run_start_mask(PackedTexts.of(column).bounds[:-1] // chunk_bytes)
    ).tolist() or [0]
    return (column[start:end] for start, end in zip(starts, [*starts[1:], len(column)]))


def positions_to_rows(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of the text that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def full_window_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` symbols fits within a single text."""
    lengths = np.diff(bounds)
    n_windows = np.maximum(lengths - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


class Minimizers(NamedTuple):
    """Minimizer positions and hashes, each with the range of window start positions it covers."""

    positions: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Self:
        """Select minimizers by index array, boolean mask or slice."""
        return self._make(column[selection] for column in self)


def find_minimizers(
    symbols: np.ndarray, bounds: np.ndarray, ngram_size: int, window: int
) -> Minimizers:
    """Find the minimizer of each window: its n-gram of ``ngram_size`` symbols with the lowest hash.

    The choice depends only on the window's content, so identical windows have the same minimizer at the same
    relative offset. Adjacent windows usually share a minimizer, so there are far fewer minimizers than windows.
    """
    is_full = full_window_mask(bounds, window)
    ngrams_per_window = window - ngram_size + 1
    index_mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + window).bit_length()) - 1)
    empty = np.zeros(0, np.int32)
    chunks = [Minimizers(empty, empty.astype(np.uint64), empty, empty)]
    for offset in range(0, len(symbols) - window + 1, _WINDOWS_PER_CHUNK):
        keys = window_hashes(
            symbols[offset : offset + _WINDOWS_PER_CHUNK + window - 1], ngram_size
        )
        minima = (keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64)
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        argmin = np.where(
            is_full[offset : offset + len(minima)],
            (minima & index_mask).astype(np.int32),
            -1,
        )
        edges = np.flatnonzero(np.append(run_start_mask(argmin), True)).astype(np.int32)
        argmin = argmin[edges[:-1]]
        chunks.append(
            Minimizers(
                argmin + offset, keys[argmin], edges[:-1] + offset, edges[1:] + offset
            ).take(argmin >= 0)
        )
    return Minimizers(*map(np.concatenate, zip(*chunks)))
