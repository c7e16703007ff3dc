"""Load pretrained tokenizer files and build cached encoders from them on the executors."""

import base64
import json
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from paysieve.llm import pretokens
from paysieve.llm.piece_cache import PieceCache
from paysieve.llm.ragged import Ragged, dictionary_encode, lengths_to_offsets

CACHED_PIECES = 2_000_000
# Small enough for the tokenizer's output to fit in the CPU cache.
PIECES_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. They are broadcast, so only the driver needs the file."""

    definition: bytes
    is_sentencepiece: bool = False

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a `.json`, `.model` or `.tiktoken` file, resolving relative names in `directory` or `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix == ".tiktoken":
            return cls(_definition_from_rank_file(path.read_bytes()))
        if path.suffix in (".json", ".model"):
            return cls(path.read_bytes(), is_sentencepiece=path.suffix == ".model")
        raise ValueError(f"{name} is neither a .json, a .model nor a .tiktoken file")


class Encoder:
    """Produces the same token ids as the underlying tokenizer, without adding special tokens, truncating or padding."""

    def __init__(self, vocabulary: Vocabulary):
        self._cache = PieceCache(CACHED_PIECES)
        self._special_strings: list[str] | None = None
        if vocabulary.is_sentencepiece:
            self._library = SentencePieceProcessor(model_proto=vocabulary.definition)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(vocabulary.definition)
        self._library.no_truncation()
        self._library.no_padding()
        definition = json.loads(self._library.to_str())
        if pretokens.can_split_for(definition):
            self._special_strings = [
                token["content"] for token in definition["added_tokens"]
            ]

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids."""
        pieces, sequences = self.split(texts)
        return sequences.expand(self.encode_pieces(pieces))

    def split(self, texts: Ragged) -> tuple[pa.Array, Ragged]:
        """Return the distinct pieces and each text as indices into them. Unsupported tokenizers leave texts unsplit."""
        if self._special_strings is None:
            return dictionary_encode(texts.to_binary(), np.arange(texts.size + 1))
        return pretokens.split(texts, self._special_strings)

    def encode_pieces(self, distinct_pieces: pa.Array) -> Ragged:
        """Return the token ids of each piece, calling the tokenizer only for cache misses."""
        is_cached, cached = self._cache.get(distinct_pieces)
        misses = distinct_pieces.filter(~is_cached)
        ids = list(
            self._call_library(
                misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
        )
        encoded = Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )
        self._cache.put(misses, encoded)
        indices = (
            np.where(is_cached, is_cached.cumsum(), cached.size + (~is_cached).cumsum())
            - 1
        )
        return cached.followed_by(encoded).take(indices)

    def _call_library(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), PIECES_PER_CALL):
            batch = texts[start : start + PIECES_PER_CALL]
            if isinstance(self._library, SentencePieceProcessor):
                yield from self._library.encode(batch, num_threads=1)
            else:
                yield from (
                    encoded.ids
                    for encoded in self._library.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks. Losing it only affects performance."""
    return Encoder(vocabulary)


@cache
def byte_characters() -> str:
    """Return the byte-to-character mapping used by byte-level vocabularies.

    Visible Latin-1 characters map to themselves. All other bytes map to consecutive code points starting at U+0100.
    """
    substitutes = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1_chars
    )


@lru_cache(maxsize=1)
def _definition_from_rank_file(content: bytes) -> bytes:
    """Convert a tiktoken rank file to an equivalent byte-level BPE tokenizer definition."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }

    def token_to_string(token: bytes) -> str:
        return token.decode("latin-1").translate(byte_characters())

    merge_candidates = (
        _last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        tuple(map(token_to_string, parts))
        for parts in merge_candidates
        if len(parts) == 2
    ]
    token_to_id = {token_to_string(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str().encode()


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the two parts of a token's final BPE merge, or a different number of parts if no merge produces it.

    Earlier merges never cross the boundaries of the resulting token, so the pair is the same in any text.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[pair], index, pair) for index, pair in pairs if pair in ranks
        ]
        if not candidates:
            break
        _, index, pair = min(candidates)
        parts[index : index + 2] = [pair]
    return parts
