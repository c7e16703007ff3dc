"""Exact token counting using a two-tier cache, with no shuffle.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens. Cache misses fall
back to the worker-local cache, and then to the tokenizer.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysieve.llm.hashtable import HashTable
from paysieve.llm.piece_cache import MAX_KEY_BYTES, build_cache_keys
from paysieve.llm.ragged import Ragged
from paysieve.llm.tasks import Columns, map_batches, summarize_texts, with_text_results
from paysieve.llm.vocabulary import Encoder, Vocabulary, worker_encoder
from paysieve.plans.scratch import Scratch

SUMMARY_SCHEMA = "pieces array<binary>, counts array<bigint>"
SUMMARIES_PER_MERGE = 32


class TokenCountCache:
    """Cached token counts for short pre-tokens, at about 40 bytes per entry. Can be reused with any corpus."""

    def __init__(self, vocabulary: Vocabulary, pieces: pa.Array):
        self.vocabulary = vocabulary
        self._table = HashTable(*build_cache_keys(pieces))
        self._lengths = np.append(
            Encoder(vocabulary).encode_pieces(pieces).lengths, -1
        ).astype(np.int16)

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, or -1 for a cache miss."""
        return self._lengths[self._table.find(*build_cache_keys(pieces))].astype(
            np.int64
        )


def build_token_count_cache(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    capacity: int = 1 << 16,
) -> TokenCountCache:
    """Build the first-tier cache with at most `capacity` pre-tokens. An empty corpus produces an empty cache.

    Each task aggregates its texts into one row of its `capacity` most frequent pre-tokens, and these rows are merged by
    tree reduction. The selection is approximate near the cutoff, which does not affect token counts.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pieces(texts: Ragged) -> pa.Table:
        pieces, sequences = worker_encoder(vocabulary_bc.value).split(texts)
        counts = pa.table(
            {
                "piece": pieces,
                "count": np.bincount(sequences.values, minlength=len(pieces)),
            }
        )
        return counts.filter(pc.less_equal(pc.binary_length(pieces), MAX_KEY_BYTES))

    def summarize(count_tables: Iterable[pa.Table]) -> Iterator[Columns]:
        top = _most_frequent_pieces(count_tables, capacity)
        yield [
            pa.ListArray.from_arrays([0, len(top)], column.combine_chunks())
            for column in top.columns
        ]

    with Scratch(docs.sparkSession) as scratch:
        summaries = scratch.keep(
            summarize_texts(
                docs,
                text,
                lambda chunks: summarize(map(count_pieces, chunks)),
                SUMMARY_SCHEMA,
            )
        )
        while (n_summaries := summaries.count()) > 1:
            coalesced_df = summaries.coalesce(
                math.ceil(n_summaries / SUMMARIES_PER_MERGE)
            )
            summaries = scratch.advance(
                map_batches(
                    coalesced_df,
                    lambda batches: summarize(map(_flatten_summaries, batches)),
                    SUMMARY_SCHEMA,
                )
            )
        top = _most_frequent_pieces(
            map(_flatten_summaries, summaries.toArrow().to_batches()), capacity
        )
    return TokenCountCache(vocabulary, top["piece"].combine_chunks())


def count_tokens(
    docs: DataFrame, cache: TokenCountCache, *, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` columns. Both are 0 for null or empty texts.

    Counts match the tokenizer library's, excluding BOS and EOS tokens. Special-token strings in a text follow that
    library's default handling.
    """
    cache_bc = docs.sparkSession.sparkContext.broadcast(cache)

    def count_chunk(texts: Ragged) -> Columns:
        encoder = worker_encoder(cache_bc.value.vocabulary)
        pieces, sequences = encoder.split(texts)
        token_counts = cache_bc.value.look_up(pieces)
        is_miss = token_counts < 0
        token_counts[is_miss] = encoder.encode_pieces(pieces.filter(is_miss)).lengths
        return texts.lengths, sequences.sums(token_counts[sequences.values])

    return with_text_results(docs, text, count_chunk, "n_bytes bigint, n_tokens bigint")


def _most_frequent_pieces(count_tables: Iterable[pa.Table], capacity: int) -> pa.Table:
    top = pa.table(
        {"piece": pa.array([], pa.large_binary()), "count": pa.array([], pa.int64())}
    )
    for counts in count_tables:
        combined = pa.concat_tables([top, counts.cast(top.schema)])
        pieces = combined["piece"].combine_chunks().dictionary_encode()
        totals = np.bincount(pieces.indices, combined["count"]).astype(np.int64)
        top = pa.table({"piece": pieces.dictionary, "count": totals})
        if len(top) > capacity:
            top = top.take(np.sort(np.argsort(-totals, kind="stable")[:capacity]))
    return top


def _flatten_summaries(summaries: pa.RecordBatch) -> pa.Table:
    return pa.table(
        {"piece": summaries["pieces"].flatten(), "count": summaries["counts"].flatten()}
    )
