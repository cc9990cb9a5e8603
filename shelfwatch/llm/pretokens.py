"""Vectorized pre-tokenization: split a batch of texts into the pieces byte-level BPE merges within.

A piece is an English contraction; a run of letters, digits or other symbols, with one optional
leading space; or a run of whitespace, excluding its last character if more text follows.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A letter, a digit and a symbol. A character that groups with none of them is whitespace.
_CHAR_CLASS_EXAMPLES = "a0!"
_WHITE_SPACE = len(_CHAR_CLASS_EXAMPLES)


@cache
def _classify_char(code_point: int) -> int:
    """Return a character's class, using the Unicode tables the vocabularies were built with."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = [
        len(pre_tokenize(example + chr(code_point))) == 1
        for example in _CHAR_CLASS_EXAMPLES
    ]
    return [*class_matches, True].index(True)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte of UTF-8 `data`."""
    char_classes = np.fromiter(map(_classify_char, range(256)), np.uint8)[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    byte_lengths = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.fromiter(
        map(_classify_char, unique_code_points.tolist()), np.uint8
    )[inverse].repeat(byte_lengths)
    return char_classes


def find_piece_bounds(
    data: np.ndarray, text_bounds: np.ndarray, atomic_spans: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the piece boundaries in concatenated UTF-8 texts.

    Each `(start, stop)` row of `atomic_spans` stays one piece, and its ends act as text boundaries.
    """
    char_classes = _classify_bytes(data)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_bounds] = is_hard_boundary[atomic_spans] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    for start, stop in atomic_spans:
        is_boundary[start + 1 : stop] = False
    return np.flatnonzero(is_boundary)
