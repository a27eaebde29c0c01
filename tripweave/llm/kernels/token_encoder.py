"""Text encoding with a ``tokenizers`` tokenizer, caching the token ids of frequent words.

A byte-level tokenizer never produces a token that spans a visible character and the whitespace after it. A text
can therefore be split at those boundaries and its pieces encoded independently. Other tokenizers encode whole texts.
"""

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripweave.llm.kernels.arrays import lengths_to_offsets
from tripweave.llm.kernels.texts import PackedTexts

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 40
_PIECES_PER_CALL = 128

# An inner piece has a safe split point on both sides: it starts with a space or line feed and ends with a visible
# ASCII or two-byte character.
_INNER_PIECE_PATTERN = re.compile(rb"[ \n].*(?:[!-~]|[\xc3-\xdf].)", re.DOTALL)


def _find_piece_bounds(texts: PackedTexts) -> np.ndarray:
    data = texts.data
    after_visible = (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    after_visible[1:] |= data[:-2] >= 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _allows_cuts(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model["type"] == "BPE"
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not config["normalizer"]
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


class TokenEncoder:
    """Encodes texts as token id arrays of dtype ``id_type``. Initialized lazily, so it is cheap to broadcast."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._allows_cuts = _allows_cuts(json.loads(self._definition))
        self._remembered: dict[bytes, bytes] = {}
        self.id_count = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ids(self, texts: Sequence[bytes]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_each(self, texts: Sequence[bytes]) -> list[bytes]:
        return [np.array(ids, self.id_type).tobytes() for ids in self._ids(texts)]

    def _encode_together(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode inner pieces in concatenated batches, then split the ids per piece using token byte lengths."""
        texts = [b"".join(batch) for batch in batched(pieces, _PIECES_PER_CALL)]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), self.id_type)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        return (
            PackedTexts(ids.view(np.uint8), bounds * ids.itemsize)
            .to_arrow()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode_pieces(self, pieces: Sequence[bytes]) -> list[bytes]:
        cached_ids = list(map(self._remembered.get, pieces))
        inner, outer = [], []
        for piece in (piece for piece, ids in zip(pieces, cached_ids) if ids is None):
            (inner if _INNER_PIECE_PATTERN.fullmatch(piece) else outer).append(piece)
        encoded = dict(
            zip(inner + outer, self._encode_together(inner) + self._encode_each(outer))
        )
        cacheable = (
            entry
            for entry in encoded.items()
            if len(entry[0]) <= _MAX_CACHED_PIECE_BYTES
        )
        self._remembered.update(
            islice(cacheable, _MAX_CACHED_PIECES - len(self._remembered))
        )
        return [ids or encoded[piece] for piece, ids in zip(pieces, cached_ids)]

    def encode(self, column: pa.Array) -> list[bytes]:
        """Return each text's token ids, without special tokens, as the raw bytes of an ``id_type`` array."""
        texts = PackedTexts.of(column)
        if not self._allows_cuts:
            return self._encode_each(texts.to_arrow().to_pylist())
        bounds = _find_piece_bounds(texts)
        pieces = PackedTexts(texts.data, bounds).to_arrow().dictionary_encode()
        encoded_pieces = self._encode_pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = PackedTexts.of(
            pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
        )
        return (
            PackedTexts(ids.data, ids.bounds[np.searchsorted(bounds, texts.bounds)])
            .to_arrow()
            .to_pylist()
        )
