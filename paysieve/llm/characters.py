"""Vectorized character classification and word tokenization on UTF-8 bytes, without decoding each text."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from paysieve.llm.ragged import Ragged, dictionary_encode

BMP_SIZE = 0x10000


def classify(data: np.ndarray, class_of: Callable[[str], int]) -> np.ndarray:
    """Return the character class for each byte of valid UTF-8. Code points above U+FFFF get the class of U+10FFFF."""
    table = _class_table(class_of)
    byte_table = bytes(table[:0x80]) + bytes([table[BMP_SIZE]]) * 0x80
    classes = np.frombuffer(bytearray(data).translate(byte_table), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_positions]
    for length, lower_bound, upper_bound in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0)):
        starts = lead_positions[
            (lead_bytes >= lower_bound) & (lead_bytes < upper_bound)
        ]
        code_points = data[starts].astype(np.int32) - lower_bound
        for offset in range(1, length):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        for offset in range(length):
            classes[starts + offset] = table[code_points]
    return classes


def tokenize_words(
    texts: Ragged, is_word_char: Callable[[str], bool]
) -> tuple[pa.Array, Ragged]:
    """Return the distinct words (runs of word characters) and each text's words as indices into that dictionary."""
    word_mask = classify(texts.values, is_word_char)
    is_boundary = np.zeros(len(word_mask) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = word_mask[boundaries[:-1]].view(bool)
    words = Ragged(texts.values, boundaries).to_strings().filter(is_word)
    return dictionary_encode(
        words, np.searchsorted(boundaries[:-1][is_word], texts.offsets)
    )


@cache
def _class_table(class_of: Callable[[str], int]) -> np.ndarray:
    return np.array(
        [class_of(chr(code_point)) for code_point in (*range(BMP_SIZE), 0x10FFFF)],
        np.uint8,
    )
