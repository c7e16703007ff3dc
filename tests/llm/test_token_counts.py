"""Tests that token counts match the reference tokenizer libraries for both cache hits and misses."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysieve.llm import token_counts
from paysieve.llm.piece_cache import MAX_KEY_BYTES
from paysieve.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from paysieve.llm.token_counts import (
    TokenCountCache,
    count_tokens,
    build_token_count_cache,
)
from paysieve.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    get_physical_plan,
    tokenizer_path,
    with_conflicting_columns,
)


def to_binary_array(*texts):
    return pa.array(texts, pa.large_binary())


@pytest.mark.parametrize(
    "name, capacity", [(BYTE_VOCABULARY, 50), (WORD_VOCABULARY, 1 << 16)]
)
def test_count_tokens_handles_edge_cases_without_shuffle(spark, name, capacity):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_tokens", "pieces"
    )
    counts_df = count_tokens(
        docs_df,
        build_token_count_cache(docs_df, Vocabulary.load(name), capacity=capacity),
    )
    expected = [
        (
            id_,
            len((text or "").encode()),
            len(reference_token_ids(name, text)),
            "pieces",
        )
        for id_, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "pieces").collect(), expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_count_tokens_supports_sentencepiece_models(spark):
    path = str(tokenizer_path("piece_bpe_32k.model"))
    docs_df = documents(spark, EDGE_CASE_ROWS)
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    for row in count_tokens(
        docs_df, build_token_count_cache(docs_df, Vocabulary.load(path))
    ).collect():
        assert row.n_tokens == len(reference_tokenizer.encode(row.text or ""))


def test_cache_holds_most_frequent_pieces_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 2)
    rows = [
        (id_, f" {letter * 3}" * 3 + " everywhere" * 2 + " rare")
        for id_, letter in enumerate("pqrstu")
    ]
    docs_df = documents(spark, rows).repartitionById(
        len(rows), F.col("doc_id").cast("int")
    )
    cache = build_token_count_cache(
        docs_df, Vocabulary.load(BYTE_VOCABULARY), capacity=2
    )
    assert cache.look_up(to_binary_array(" everywhere", " rare")).tolist() == [1, -1]


def test_oversized_or_padded_pieces_do_not_collide_with_cached_keys():
    cache = TokenCountCache(
        Vocabulary.load(BYTE_VOCABULARY), to_binary_array("a" * MAX_KEY_BYTES, "!")
    )
    assert (cache.look_up(to_binary_array("a" * MAX_KEY_BYTES, "!")) > 0).all()
    assert (
        cache.look_up(
            to_binary_array(
                "a" * (MAX_KEY_BYTES + 1), "a" * (256 + MAX_KEY_BYTES), "!\0", ""
            )
        )
        == -1
    ).all()


def test_cache_built_from_empty_corpus_is_usable(spark):
    cache = build_token_count_cache(
        documents(spark, []), Vocabulary.load(BYTE_VOCABULARY)
    )
    assert count_tokens(documents(spark, []), cache).collect() == []
    assert (
        count_tokens(documents(spark, [(1, "two words")]), cache).first().n_tokens == 2
    )
