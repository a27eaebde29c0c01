"""Word tokenization for text in any script, ignoring case and punctuation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripweave.llm.kernels.arrays import expand_spans
from tripweave.llm.kernels.texts import PackedTexts

_GAP, _LETTER, _UNSPACED = 0, 1, 2

# Maps the first code point of each Unicode range to its character class: separators (punctuation and
# symbols), letters, or scripts written without spaces.
_CHAR_CLASS_RANGES = {
    0x0080: _GAP,
    0x00C0: _LETTER,
    0x0E00: _UNSPACED,  # Thai, Lao, Tibetan, Myanmar
    0x10A0: _LETTER,
    0x1780: _UNSPACED,  # Khmer
    0x1800: _LETTER,
    0x2000: _GAP,
    0x3040: _UNSPACED,  # kana and Chinese characters
    0xA000: _LETTER,
    0xF900: _UNSPACED,
    0xFB00: _LETTER,
    0xFF00: _GAP,  # full-width forms
    0xFF10: _LETTER,
    0xFF1A: _GAP,
    0xFF21: _LETTER,
    0xFF5B: _GAP,
    0xFF66: _UNSPACED,
    0xFFA0: _LETTER,
    0x20000: _UNSPACED,
    0x40000: _LETTER,
}
_RANGE_STARTS, _RANGE_KINDS = np.array(list(_CHAR_CLASS_RANGES.items())).T
_BYTE_CLASSES = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)], np.uint8
)


def tokenize_and_hash(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize valid UTF-8 texts and return a flat array of word hashes and each text's offsets into it.

    In scripts written without spaces, each character is treated as a word.
    """
    texts = PackedTexts.of(pc.utf8_lower(column))
    byte_classes = _BYTE_CLASSES.take(texts.data)
    lead_positions = np.flatnonzero((texts.data == 0xC2) | (texts.data >= 0xE0))
    widths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], texts.data[lead_positions], "right")
    positions = expand_spans(lead_positions, lead_positions + widths)
    code_points = np.frombuffer(
        texts.data[positions].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes = _RANGE_KINDS[
        np.searchsorted(_RANGE_STARTS, code_points, "right") - 1
    ]
    # Alternate between two class IDs so that adjacent unspaced characters become separate tokens.
    byte_classes[positions] = np.repeat(
        char_classes + (char_classes == _UNSPACED) * (np.arange(len(char_classes)) % 2),
        widths,
    )
    starts, ends, offsets = texts.tokens(byte_classes)
    return texts.hashes(starts, ends), offsets
