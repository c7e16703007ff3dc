"""Tests for the array helpers, the Python UDF wrapper and row digests."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.characters import tokenize_words
from paysieve.llm.columns import row_digest
from paysieve.llm.hashtable import HashTable
from paysieve.llm.ragged import Ragged
from paysieve.llm.tasks import CHUNK_BYTES, with_text_results
from paysieve.plans.scratch import materialize
from tests.llm.samples import as_ragged_bytes, documents, get_physical_plan

KEYS = st.tuples(
    st.integers(0, 5), st.sampled_from([0, 1, 2, 3, 1 << 40, 1 << 63, (1 << 64) - 1])
)


@settings(deadline=None, derandomize=True)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_hash_table_finds_only_stored_keys(stored_keys, lookup_keys):
    def to_key_columns(keys):
        return np.array(keys, np.uint64).reshape(-1, 2).T.copy()

    indices = HashTable(*to_key_columns(stored_keys)).find(*to_key_columns(lookup_keys))
    assert indices.tolist() == [
        stored_keys.index(key) if key in stored_keys else -1 for key in lookup_keys
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("ab1 .,é語\n–🙂"), min_size=1))
def test_tokenize_words_respects_text_boundaries(texts):
    distinct_words, word_indices = tokenize_words(as_ragged_bytes(texts), str.isalnum)
    words_by_text = [
        distinct_words.take(word_indices.at(index)).to_pylist()
        for index in range(word_indices.size)
    ]
    assert words_by_text == [re.findall(r"\w+", text) for text in texts]


def test_chunking_sliced_array_does_not_split_texts():
    texts = Ragged.of_strings(
        pa.array(["skipped", "", "ab", "c", "too long", "", "d"]).slice(1)
    )
    assert [chunk.to_strings().to_pylist() for chunk in texts.chunks(3)] == [
        ["", "ab", "c"],
        ["too long"],
        ["", "d"],
    ]


def test_udf_results_align_with_rows_across_chunks(spark):
    sizes = [CHUNK_BYTES + 1, 0, CHUNK_BYTES // 2, 3, CHUNK_BYTES, 1]
    docs_df = documents(spark, [(size, "x" * size) for size in sizes])
    result_df = with_text_results(
        docs_df, "text", lambda texts: [texts.lengths], "size bigint"
    )
    assert result_df.select("doc_id", "size").collect() == [
        (size, size) for size in sizes
    ]


def test_udf_is_evaluated_once_and_allows_predicate_pushdown(spark):
    docs_df = materialize(documents(spark, [(1, "a")]))
    result_df = with_text_results(
        docs_df, "text", lambda texts: [texts.lengths], "size bigint"
    )
    plan = get_physical_plan(result_df.filter("size > 0 AND doc_id > 7"))
    assert plan.count("ArrowEvalPython") == 1 and "GreaterThan(doc_id,7)" in plan


def test_invalid_utf8_is_replaced_before_udf(spark):
    # The bytes are deliberately corrupted.
    docs_df = spark.range(1).selectExpr("CAST(X'61FF62' AS string) AS text")
    assert (
        with_text_results(
            docs_df, "text", lambda texts: [texts.to_strings()], "seen string"
        )
        .first()
        .seen
        == "a�b"
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ("array('a, b')", "array('a', 'b')"),
        ("array('null')", "array(NULL)"),
        ("map('a', 'b -> c')", "map('a -> b', 'c')"),
        ("struct('a, b', 'c')", "struct('a', 'b, c')"),
        # Both instants are 02:30 in the session time zone because of a DST transition.
        ("timestamp'2023-04-01T16:00:00Z'", "timestamp'2023-04-01T17:00:00Z'"),
        ("array(timestamp_micros(1))", "array(timestamp_micros(2))"),
    ],
)
def test_row_digest_matches_only_for_equal_rows(spark, one, other):
    df = spark.range(3).selectExpr(f"IF(id < 2, {one}, {other}) AS `a.b`")
    first, duplicate, different = df.select(row_digest(df)).collect()
    assert first == duplicate != different
