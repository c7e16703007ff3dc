"""Tests that the PPM and unigram language models match symbol-by-symbol reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from paysieve.llm import ppm, unigram
from tests.comparison import assert_same_rows
from tests.failures import simulate_executor_loss
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

TRAINING = [
    None,
    "",
    "Two words",
    "Two words",
    "aaaaaaab",
    "x" * 3000,
    *(generate_text(seed, 150) for seed in range(5, 12)),
]


def context_symbol_pairs(text, order):
    padded = ("start",) * order + (*(text or "").encode(), "end")
    return [
        (padded[index - order : index], padded[index])
        for index in range(order, len(padded))
    ]


def symbol_bits(context, symbol, counts):
    probability, excluded = 1.0, set()
    for symbol_counts in filter(
        None, (counts.get(context[start:]) for start in range(len(context) + 1))
    ):
        total = sum(
            count for other, count in symbol_counts.items() if other not in excluded
        ) + len(symbol_counts)
        probability *= (symbol_counts[symbol] or len(symbol_counts)) / total
        if symbol in symbol_counts:
            break
        excluded |= symbol_counts.keys()
    else:
        probability /= 256 - len(excluded)
    return -math.log2(probability)


def code_bits(text, counts, order):
    return sum(
        count * symbol_bits(*pair, counts)
        for pair, count in Counter(context_symbol_pairs(text, order)).items()
    )


def adaptive_code_bits(text, order):
    bits, counts = 0.0, defaultdict(Counter)
    for context, symbol in context_symbol_pairs(text, order):
        bits += symbol_bits(context, symbol, counts)
        for start in range(order + 1):
            counts[context[start:]][symbol] += 1
    return bits


def word_tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def baseline_rows(rows, training_texts):
    counts = Counter(token for text in training_texts for token in word_tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        tokens = word_tokens(text)
        score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        yield doc_id, len(tokens), sum(token in counts for token in tokens), score


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_with_escapes_and_exclusions(spark, order):
    counts = defaultdict(Counter)
    for context, symbol in (
        pair for text in TRAINING for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            counts[context[start:]][symbol] += 1
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "text AS original")
    scored_df = ppm.score(
        docs_df, ppm.train(documents(spark, enumerate(TRAINING)), order=order)
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = scored_df.collect()
    assert_same_rows((row[:2] for row in rows), EDGE_CASE_ROWS)
    for row in rows:
        assert row.code_bits == pytest.approx(
            code_bits(row.original, counts, order), abs=1e-3, rel=1e-8
        )
        assert row.score == pytest.approx(-row.code_bits * math.log10(2))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_adaptive_code_lengths_match_reference_with_per_symbol_updates(spark, order):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).selectExpr("*", "text AS original"),
        "score",
        "bits",
    )
    scored_df = ppm.score_adaptively(docs_df, order=order)
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = scored_df.filter("bits = 'bits'").collect()
    assert_same_rows((row[:2] for row in rows), EDGE_CASE_ROWS)
    for row in rows:
        assert row.code_bits == pytest.approx(
            adaptive_code_bits(row.original, order), rel=1e-9
        )
        assert row.score == pytest.approx(-row.code_bits * math.log10(2))
    assert {row.code_bits for row in rows if not row.original} == {8}


@pytest.mark.usefixtures("large_plans")
def test_joined_and_broadcast_trie_scores_match(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "row", "gram", "count"
    )
    with simulate_executor_loss(spark):
        model = ppm.train(documents(spark, enumerate(TRAINING)), order=2)
        joined_df = ppm.score(docs_df, model, most_broadcast_edges=150)
    broadcast_df = ppm.score(docs_df, model)
    assert (
        Counter(joined_df.collect()) == Counter(broadcast_df.collect())
        and joined_df.columns == broadcast_df.columns
    )


def test_held_out_text_compresses_better_than_reversed_text(spark):
    model = ppm.train(documents(spark, enumerate(TRAINING)))
    held_out_row, reversed_row = ppm.score(
        documents(
            spark, [(1, generate_text(99, 100)), (2, generate_text(99, 100)[::-1])]
        ),
        model,
    ).collect()
    assert 2 * held_out_row.code_bits < reversed_row.code_bits


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("most_broadcast_words", [0, 30, 1 << 18])
def test_unigram_scores_are_independent_of_broadcast_limit(spark, most_broadcast_words):
    model = unigram.train(documents(spark, enumerate(TRAINING)))
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_known", "row", "word", "rare"
    )
    scored_df = unigram.score(
        docs_df, model, most_broadcast_words=most_broadcast_words
    ).filter("rare = 'rare'")
    assert_same_rows(
        scored_df.select("doc_id", *unigram.RESULT_COLUMNS).collect(),
        baseline_rows(EDGE_CASE_ROWS, TRAINING),
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "ab c")])
    empty_ppm = ppm.train(empty_df)
    empty_unigram = unigram.train(empty_df)
    assert ppm.score(docs_df, empty_ppm).first().code_bits == 8 * 5
    assert unigram.score(docs_df, empty_unigram).collect() == [(1, 3, 0, 0.0)]
    assert (
        ppm.score(empty_df, empty_ppm).collect()
        == unigram.score(empty_df, empty_unigram).collect()
        == []
    )
    assert ppm.score_adaptively(empty_df).collect() == []
