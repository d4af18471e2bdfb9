"""Per-byte character classification of UTF-8 text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

# One capture group per character class after OTHER, in the order above.
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\p{White_Space})|(\p{M})")


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    """Classify code points. Those newer than Arrow's Unicode tables are OTHER, as in tokenizers."""
    chars = list(map(chr, code_points))
    classes = np.array(
        [m.lastindex if m else OTHER for m in map(_CHAR_CLASS_PATTERN.match, chars)],
        np.uint8,
    )
    is_printable = pc.utf8_is_printable(pa.array(chars, pa.string())).to_numpy(
        zero_copy_only=False
    )
    classes[~is_printable & (classes != SPACE)] = OTHER
    return classes


_BYTE_CLASSES = _classify_code_points(list(range(256))).tobytes()


def is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. The input must be valid UTF-8."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_indices = np.cumsum(is_char_start(data[non_ascii])) - 1
    classes[non_ascii] = _classify_code_points(unique_code_points.tolist())[
        inverse[char_indices]
    ]
    return classes
