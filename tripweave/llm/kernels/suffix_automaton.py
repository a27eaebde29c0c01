"""A word-level suffix automaton (Blumer et al. 1985) that tracks the first document containing each substring."""

import pickle
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tripweave.llm.kernels.arrays import expand_spans

_SYMBOL_BITS = 32
# The separator ends every passage so that matches cannot cross passages. Out-of-vocabulary words map to _UNKNOWN.
_SEPARATOR, _UNKNOWN = 2**31 - 2, 2**31 - 1

# Ratio of a lane's length to the overlap that it must read before its first word.
_LANE_FACTOR = 8


class _AutomatonBuilder:
    """Builds the automaton incrementally, one symbol at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.first_ranks = [0]
        self._last = 0

    def _add_state(
        self, transitions: dict[int, int], link: int, length: int, first_rank: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.first_ranks.append(first_rank)
        return len(self.links) - 1

    def extend(self, symbol: int, rank: int) -> None:
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = self._last
        new_state = self._last = self._add_state({}, 0, lengths[state] + 1, rank)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = links[state]
        if state < 0:
            return
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return
        clone = self._add_state(
            transitions[target].copy(),
            links[target],
            lengths[state] + 1,
            self.first_ranks[target],
        )
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
        links[target] = links[new_state] = clone


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in a set of passages, using flat arrays linear in their total length.

    Texts are passed as one flat ``words`` array, where text ``i`` is ``words[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, words: pa.Array, offsets: np.ndarray, ranks: np.ndarray):
        """Build the automaton from one or more passages, which must be sorted by ascending ``ranks``."""
        encoded = words.dictionary_encode()
        builder = _AutomatonBuilder()
        symbols = encoded.indices.to_numpy().tolist()
        for rank, (start, end) in zip(ranks.tolist(), pairwise(offsets.tolist())):
            for symbol in (*symbols[start:end], _SEPARATOR):
                builder.extend(symbol, rank)
        states = np.repeat(np.arange(len(builder.moves)), list(map(len, builder.moves)))
        keys = states << _SYMBOL_BITS | np.fromiter(
            chain.from_iterable(builder.moves), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        self._vocabulary = encoded.dictionary
        self._keys = np.sort(keys)
        self._targets = targets[np.argsort(keys)]
        self._links, self._lengths = np.array(
            [builder.links, builder.lengths], np.int32
        ).clip(0)
        self._first_ranks = np.array(builder.first_ranks)

    def to_bytes(self) -> bytes:
        """Serialize the automaton for other tasks. Arrays are split into byte planes, which compress far better."""
        planes = {
            name: values.view(np.uint8).reshape(len(values), -1).T.copy()
            for name, values in vars(self).items()
            if isinstance(values, np.ndarray)
        }
        return zstandard.compress(pickle.dumps((self._vocabulary, planes)), 1)

    @classmethod
    def from_bytes(cls, payload: bytes) -> Self:
        """Deserialize an automaton produced by :meth:`to_bytes`."""
        automaton = cls.__new__(cls)
        automaton._vocabulary, planes = pickle.loads(zstandard.decompress(payload))
        for name, byte_planes in planes.items():
            setattr(
                automaton,
                name,
                byte_planes.T.copy().view(f"i{len(byte_planes)}").ravel(),
            )
        return automaton

    def matching_statistics(
        self, words: pa.Array, offsets: np.ndarray, ranks: np.ndarray, max_length: int
    ) -> np.ndarray:
        """For each word, return the length of the longest sequence ending there that occurs in a lower-rank passage.

        Lengths are capped at ``max_length``, so each depends only on the last ``max_length`` words. Texts are
        therefore split into overlapping lanes that advance in lockstep, each following a transition if one
        exists and a suffix link otherwise.
        """
        symbols = pc.index_in(words, self._vocabulary).fill_null(_UNKNOWN).to_numpy()
        lane_size = _LANE_FACTOR * max_length
        lane_counts = -(-np.diff(offsets) // lane_size)
        rows = np.repeat(np.arange(len(lane_counts)), lane_counts)
        starts = offsets[rows] + lane_size * expand_spans(0 * lane_counts, lane_counts)
        cursors, ends = np.maximum(starts - max_length + 1, offsets[rows]), np.minimum(
            starts + lane_size, offsets[rows + 1]
        )
        ranks, states, lengths = (
            ranks[rows],
            np.zeros_like(cursors),
            np.zeros_like(cursors),
        )
        match_lengths = np.zeros(len(symbols), np.int64)
        while len(cursors):
            symbol = symbols[cursors]
            keys = states << _SYMBOL_BITS | symbol
            transitions = np.minimum(
                np.searchsorted(self._keys, keys), len(self._keys) - 1
            )
            next_states = self._targets[transitions].astype(np.int64)
            is_match = (self._keys[transitions] == keys) & (
                self._first_ranks[next_states] < ranks
            )
            is_restart = (states == 0) | (symbol == _UNKNOWN)
            states = np.where(is_match, next_states, self._links[states] * ~is_restart)
            lengths = np.where(is_match, lengths + 1, self._lengths[states])
            np.maximum.at(match_lengths, cursors, lengths * is_match)
            cursors = cursors + (is_match | is_restart)
            if not (active := cursors < ends).all():
                cursors, ends, ranks, states, lengths = (
                    column[active] for column in (cursors, ends, ranks, states, lengths)
                )
        return match_lengths.clip(max=max_length)
