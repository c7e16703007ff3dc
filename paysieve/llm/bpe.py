"""Byte-level BPE: encode text to token ids with offsets, and decode ids back to text. No shuffle is required."""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.columns import named
from paysieve.llm.ragged import Ragged, lengths_to_offsets
from paysieve.llm.tasks import Columns, with_computed_columns, with_text_results
from paysieve.llm.vocabulary import Vocabulary, byte_characters, worker_encoder

IDS_PER_CHUNK = 1 << 19
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    offsets: bool = False,
) -> DataFrame:
    """Add each text's token `ids` and token count, `n_tokens`. Null or empty text produces no tokens.

    With `offsets`, also add the arrays `starts` and `ends`: each token's span in code points, with an exclusive end.
    If a character's bytes are split across tokens, each of those spans includes the whole character.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode_chunk(texts: Ragged) -> Columns:
        ids = worker_encoder(broadcast_vocab.value).encode(texts)
        spans = _get_decoder(broadcast_vocab.value).spans(ids) if offsets else ()
        return ids.to_lists(), ids.lengths, *(span.to_lists() for span in spans)

    schema = "ids array<int>, n_tokens bigint" + (
        ", starts array<int>, ends array<int>" if offsets else ""
    )
    return with_text_results(docs, text, encode_chunk, schema)


def decode(df: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids") -> DataFrame:
    """Decode each array of token ids, adding the exact `decoded_bytes` and the `decoded` text.

    Characters split across tokens are reassembled. A truncated character, e.g. at a training window boundary, becomes
    U+FFFD in the text, but the bytes of consecutive windows still concatenate correctly. A null or unknown id becomes
    U+FFFD in both columns, and a null array is treated as empty.
    """
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for batch in batches:
            token_ids = Ragged(
                batch.flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(batch.value_lengths().to_numpy()),
            )
            for chunk in token_ids.chunks(IDS_PER_CHUNK):
                decoded_bytes = (
                    _get_decoder(broadcast_vocab.value).decode(chunk).to_binary()
                )
                yield decoded_bytes, [
                    value.decode(errors="replace")
                    for value in decoded_bytes.to_pylist()
                ]

    input_col = F.coalesce(named(ids).cast("array<bigint>"), F.array())
    return with_computed_columns(
        df, input_col, decode_batches, "decoded_bytes binary, decoded string"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, for checking that a vocabulary is lossless on a corpus.

    Adds `n_tokens`, the ids as little-endian unsigned 32-bit integers in `packed_ids`, and their `decoded_bytes`. All
    are empty for a null or empty text.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def round_trip_chunk(texts: Ragged) -> Columns:
        ids = worker_encoder(broadcast_vocab.value).encode(texts)
        return (
            ids.lengths,
            ids.to_binary(),
            _get_decoder(broadcast_vocab.value).decode(ids).to_binary(),
        )

    return with_text_results(
        docs,
        text,
        round_trip_chunk,
        "n_tokens bigint, packed_ids binary, decoded_bytes binary",
    )


class TokenDecoder:
    """Maps token ids to bytes by inverting the byte-to-character table."""

    def __init__(self, vocabulary: Vocabulary):
        definition = json.loads(vocabulary.definition)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        id_to_bytes = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in definition["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self._unknown_id = max(id_to_bytes) + 1
        self._tokens = Ragged.of_buffers(
            [id_to_bytes.get(id_, REPLACEMENT) for id_ in range(self._unknown_id + 1)]
        )
        is_char_start = self._tokens.values & 0xC0 != 0x80
        self._characters_begun = self._tokens.sums(is_char_start)
        self._continues_character = ~is_char_start[self._tokens.offsets[:-1]]

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to bytes."""
        is_known = (ids.values >= 0) & (ids.values < self._unknown_id)
        return Ragged(
            np.where(is_known, ids.values, self._unknown_id), ids.offsets
        ).expand(self._tokens)

    def spans(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return each token's start (inclusive) and end (exclusive) code point offsets within its text."""
        char_offsets = lengths_to_offsets(self._characters_begun[ids.values])
        text_starts = np.repeat(char_offsets[ids.offsets[:-1]], ids.lengths)
        starts = char_offsets[:-1] - text_starts - self._continues_character[ids.values]
        return Ragged(starts, ids.offsets), Ragged(
            char_offsets[1:] - text_starts, ids.offsets
        )


@lru_cache(maxsize=1)
def _get_decoder(vocabulary: Vocabulary) -> TokenDecoder:
    return TokenDecoder(vocabulary)


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    if (
        vocabulary.is_sentencepiece
        or (json.loads(vocabulary.definition)["decoder"] or {}).get("type")
        != "ByteLevel"
    ):
        raise ValueError("this is no byte-level vocabulary")
    return df.sparkSession.sparkContext.broadcast(vocabulary)
