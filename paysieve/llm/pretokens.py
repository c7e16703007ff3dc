"""Split texts into pre-tokens, the substrings that a BPE tokenizer encodes independently.

Pre-tokens repeat heavily in a corpus, so they are deduplicated before encoding. Texts are split only where the split
pattern guarantees a boundary. Around rare characters, contractions and special strings, a piece may therefore contain
several pre-tokens. The tokenizer splits those itself, so the token ids always match those of the whole text.
"""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from paysieve.llm.characters import classify
from paysieve.llm.ragged import Ragged, dictionary_encode

# Split patterns for byte-level vocabularies and for lowercase vocabularies with end-of-word markers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

UNCERTAIN, LETTER, NUMBER, SYMBOL, APOSTROPHE, SPACE, OTHER_BLANK = range(7)

# Maps each character class to the classes that always start a new pre-token when they follow it.
ENDS_BEFORE = {
    LETTER: (NUMBER, SYMBOL, APOSTROPHE, SPACE, OTHER_BLANK),
    NUMBER: (LETTER, SYMBOL, APOSTROPHE, SPACE, OTHER_BLANK),
    SYMBOL: (LETTER, NUMBER, SPACE, OTHER_BLANK),
    APOSTROPHE: (NUMBER, SPACE, OTHER_BLANK),
}
_IS_CUT_BY_PAIR = bytes(
    pair % 8 in ENDS_BEFORE.get(pair // 8, ()) for pair in range(256)
)


def split(
    texts: Ragged, special_strings: Sequence[str] = ()
) -> tuple[pa.Array, Ragged]:
    """Split and dictionary-encode texts, returning the distinct pieces and each text's indices into them."""
    classes = classify(texts.values, _classify_character)
    is_whitespace = classes >= SPACE
    is_nonspace_continuation = (classes != UNCERTAIN) & ~is_whitespace
    is_nonspace_continuation[texts.offsets[texts.offsets < len(classes)]] = False

    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = np.frombuffer(
        (classes[:-1] * 8 + classes[1:]).tobytes().translate(_IS_CUT_BY_PAIR), bool
    )
    # Split off the last character of a whitespace run: a space prefixes the next piece, and any other is its own piece.
    is_boundary[1:-2] |= (
        is_whitespace[:-2] & is_whitespace[1:-1] & is_nonspace_continuation[2:]
    )
    for special in map(str.encode, special_strings):
        for match in re.finditer(
            re.escape(special[:1]) + b"(?=" + re.escape(special[1:]) + b")",
            texts.values.data,
        ):
            is_boundary[max(match.start() - 1, 0) : match.start() + len(special)] = (
                False
            )
    is_boundary[texts.offsets] = True
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (classes[:-1] == OTHER_BLANK) & is_nonspace_continuation[1:]
    )

    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode(
        Ragged(texts.values, boundaries).to_binary(),
        np.searchsorted(boundaries, texts.offsets),
    )


def can_split_for(tokenizer: dict) -> bool:
    """Return whether `split` preserves the token ids for a tokenizer with this JSON definition."""
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    split_words = {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_pipelines = (
        (None, byte_level | {"use_regex": True}),
        (
            {
                "type": "Sequence",
                "normalizers": [
                    {"type": "NFC"},
                    collapse_whitespace,
                    {"type": "Lowercase"},
                ],
            },
            {
                "type": "Sequence",
                "pretokenizers": [split_words, byte_level | {"use_regex": False}],
            },
        ),
    )
    context_sensitive_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        tokenizer["normalizer"],
        tokenizer["pre_tokenizer"],
    ) in supported_pipelines and not any(
        token[option]
        for token in tokenizer["added_tokens"]
        for option in context_sensitive_options
    )


def _classify_character(character: str) -> int:
    """Return the character's class, or `UNCERTAIN` if it varies by Unicode version or normalization may change it."""
    if character in " \t\n\v\f\r":
        return SPACE if character == " " else OTHER_BLANK
    if character == "'":
        return APOSTROPHE
    category = unicodedata.category(character)[0]
    is_stable = (
        category == unicodedata.ucd_3_2_0.category(character)[0]
        and unicodedata.is_normalized("NFC", character)
        and len(character.lower()) == 1
    )
    return (
        {"L": LETTER, "N": NUMBER, "P": SYMBOL, "S": SYMBOL}.get(category, UNCERTAIN)
        if is_stable
        else UNCERTAIN
    )
