"""Tests that the sampling exponent meets the target entropy and that the mixture matches the source weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysieve.llm import mixing
from paysieve.llm.mixing import MixConfig, SourceSizeHistogram
from tests.comparison import assert_same_rows
from tests.failures import simulate_executor_loss
from tests.llm.samples import EDGE_CASE_ROWS, table, with_conflicting_columns

SOURCE_SIZES = (90_000, 4_000, 4_000, 500)
MAX_DOC_TOKENS = 20


def expected_weights(exponent, sizes=SOURCE_SIZES):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def expected_entropy(exponent):
    return -sum(weight * math.log2(weight) for weight in expected_weights(exponent))


def exponent_for(config):
    return SourceSizeHistogram(Counter(SOURCE_SIZES)).exponent_for(
        config, config.budget or sum(SOURCE_SIZES)
    )


def test_exponent_meets_target_entropy():
    assert expected_entropy(
        exponent_for(MixConfig(entropy_bits=1.2, max_epochs=100))
    ) == pytest.approx(1.2)
    assert expected_entropy(
        exponent_for(MixConfig(flatten=0.5, max_epochs=100))
    ) == pytest.approx((expected_entropy(1) + 2) / 2)
    assert (
        exponent_for(MixConfig(entropy_bits=0.1)) == 1
        and exponent_for(MixConfig(entropy_bits=5, max_epochs=100)) == 0
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    min_weight = expected_weights(
        exponent_for(MixConfig(entropy_bits=2, max_epochs=3))
    )[-1]
    assert min_weight * sum(SOURCE_SIZES) / SOURCE_SIZES[-1] == pytest.approx(3)
    with pytest.raises(ValueError, match="budget"):
        exponent_for(MixConfig(budget=5 * sum(SOURCE_SIZES)))


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(6)
    sources = ["web"] * 2400 + ["books"] * 400 + [None] * 150 + [""] * 100
    rows = [
        (doc_id, source, rng.randint(1, MAX_DOC_TOKENS))
        for doc_id, source in enumerate(sources)
    ]
    return table(
        spark, rows + [(-1, "web", 7)] * 1500, "doc_id bigint, source string, size int"
    )


@pytest.fixture(scope="module")
def readings(skewed):
    return mixing.mix(
        skewed, MixConfig(block_tokens=300, max_epochs=10), tokens=F.col("size")
    ).collect()


def tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row.source] += row.size
    return totals


def test_mixture_prefixes_match_source_weights(skewed, readings):
    sizes = tokens_by_source(skewed.collect())
    weights = dict(
        zip(sizes, expected_weights(readings[0].exponent, sizes.values()), strict=True)
    )
    assert {row.source: row.weight for row in readings} == pytest.approx(
        weights
    ) and 0 < readings[0].exponent < 1
    for fraction in (0.1, 0.5, 1):
        prefix_tokens = tokens_by_source(
            row for row in readings if row.position <= fraction
        )
        assert prefix_tokens == pytest.approx(
            {source: fraction * sizes.total() * weights[source] for source in sizes},
            abs=MAX_DOC_TOKENS / 2 + 1,
        )


def test_each_epoch_reshuffles_and_samples_without_replacement(readings):
    sorted_rows = sorted(
        (row for row in readings if row.source == ""), key=lambda row: row.position
    )
    *full_epochs, last_epoch = (
        [row.doc_id for row in sorted_rows if row.epoch == epoch]
        for epoch in range(sorted_rows[-1].epoch + 1)
    )
    assert (
        len(full_epochs) > 1
        and full_epochs[0] != full_epochs[1]
        and len(last_epoch) == len(set(last_epoch))
    )
    assert all(sorted(ids) == list(range(2950, 3050)) for ids in full_epochs)
    assert 300 < sum(row.doc_id == -1 for row in readings) < 1200


@pytest.mark.usefixtures("large_plans")
def test_mixture_is_independent_of_partitioning_and_plan(spark, skewed, readings):
    with simulate_executor_loss(spark):
        mixed_df = mixing.mix(
            skewed.repartition(5),
            MixConfig(block_tokens=300, max_epochs=10),
            tokens=F.col("size"),
        )
    assert Counter(mixed_df.collect()) == Counter(readings)


def test_proportional_mixture_of_edge_case_rows_is_a_permutation(spark):
    rows = [
        (*row, (None, "a", "b")[index % 3])
        for index, row in enumerate(EDGE_CASE_ROWS + EDGE_CASE_ROWS[:3])
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, source string"),
        "position",
        "digest",
        "block",
    )
    sorted_df = mixing.mix_and_sort(docs_df, MixConfig(flatten=0))
    assert sorted_df.columns == docs_df.columns
    assert_same_rows(sorted_df.collect(), docs_df.collect())


def test_skips_source_whose_quota_rounds_to_zero(spark):
    rows = [(f"word{index}", "web") for index in range(100)] + [(None, "blank")]
    mixed_df = mixing.mix(
        table(spark, rows, "text string, source string"),
        MixConfig(flatten=0, budget=20),
    )
    assert [row.source for row in mixed_df.collect()] == ["web"] * 10


def test_empty_input_or_zero_budget_returns_no_rows(spark, skewed):
    assert mixing.mix(table(spark, [], "text string, source string")).collect() == []
    assert mixing.mix(skewed, MixConfig(budget=0), tokens=F.col("size")).collect() == []
