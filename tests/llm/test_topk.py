"""Tests that top-k search matches a brute-force reference regardless of partitioning."""

import math
import random

import pytest
from pyspark.errors import PythonException

from paysieve.llm.topk import top_k
from tests.comparison import assert_same_rows
from tests.llm.samples import table, with_conflicting_columns


def create_vectors_df(spark, rows, weight_type="int"):
    return table(
        spark, rows, f"id bigint, terms array<int>, weights array<{weight_type}>"
    )


def brute_force_top_k(queries, corpus, k, skip_own=True):
    def dot_product(query, row):
        pairs = (
            (s, x, t, y)
            for s, x in zip(*query[1:], strict=True)
            for t, y in zip(*row[1:], strict=True)
        )
        return sum(x * y for s, x, t, y in pairs if s == t)

    for query in queries:
        ranked = sorted(
            (-dot_product(query, row), row[0])
            for row in corpus
            if not (skip_own and row[0] == query[0])
        )
        yield from (
            (query[0], rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "postings_per_task, skip_own", [(1 << 20, True), (60, True), (200, False)]
)
def test_sparse_vectors_with_many_ties_match_brute_force(
    spark, postings_per_task, skip_own
):
    rng = random.Random(3)
    sizes = (rng.randrange(6) for _ in range(120))
    corpus = [
        (id_, rng.choices(range(9), k=n), rng.choices(range(-2, 3), k=n))
        for id_, n in enumerate(sizes, -10)
    ]
    queries = corpus[::6]
    corpus += [(500, [1, 2], [2, 2])] * 40
    input_dfs = (
        with_conflicting_columns(create_vectors_df(spark, rows), "key", "cell", "score")
        for rows in (queries + queries[:2], corpus)
    )
    top_k_df = top_k(
        *input_dfs, 7, skip_own=skip_own, postings_per_task=postings_per_task
    )
    assert_same_rows(
        top_k_df.collect(), brute_force_top_k(queries, corpus, 7, skip_own)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [0, 1], [1.0, 0.5]),
        (1, [1], [-4.0]),
        (2, [0], [-0.25]),
        (3, [], []),
    ]
    invalid_rows = [
        (None, [0], [1.0]),
        (4, None, None),
        (5, [0], [None]),
        (6, [None], [1.0]),
        (7, [0, 1], [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        valid_rows + invalid_rows + [(8, [0], [math.nan]), (9, [0], [-math.inf])],
        "double",
    )
    assert sorted(top_k(vectors_df, vectors_df, 10).collect()) == sorted(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [0], [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )


def test_raises_when_scores_overflow_64_bits(spark):
    vectors_df = create_vectors_df(
        spark, [(1, [0], [1 << 32]), (2, [0], [1 << 32])], "bigint"
    )
    with pytest.raises(PythonException, match="beyond 64 bits"):
        top_k(vectors_df, vectors_df, 1).collect()
