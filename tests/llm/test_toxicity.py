"""Tests that the index matches brute force and k-NN voting classifies held-out documents. The insults are made up."""

import random

import numpy as np
import pytest

from paysieve.llm import toxicity
from paysieve.llm.blockmax import BlockMaxIndex
from paysieve.llm.ragged import Ragged, lengths_to_offsets
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ("Zork", "blargh", "quux", "wretchling", "grumblesnout", "fnord")


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def corpus(ids):
    """Yield an 80-word document per ID, inserting three insults when the ID is a multiple of five."""
    for id_ in ids:
        insults = random.Random(id_).sample(INSULTS, 3) if id_ % 5 == 0 else []
        yield id_, ", ".join(
            [generate_text(id_, 40), *insults, generate_text(-id_ - 10_000, 40)]
        )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(id_, int(id_ % 5 == 0)) for id_ in range(400)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (10, 0),
        (9999, 1),
    ]
    return toxicity.fit(
        with_conflicting_columns(documents(spark, corpus(range(600))), "id", "label"),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize("block_size, k", [(1, 1), (4, 3), (32, 15), (8, 1000)])
def test_index_returns_exact_nearest_neighbours(block_size, k):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (300, 20)) * (rng.random((300, 20)) < 0.15) / 4
    terms = Ragged(
        dense.nonzero()[1], lengths_to_offsets(np.count_nonzero(dense, axis=1))
    )
    index = BlockMaxIndex(terms, dense[dense > 0], 20, block_size)
    for query in dense[:60]:
        scores = dense @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        actual, actual_scores = index.nearest(query.nonzero()[0], query[query > 0], k)
        assert (
            actual.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )


def test_classifies_held_out_documents_with_evidence(spark, model):
    for row in toxicity.score(
        documents(spark, corpus(range(400, 600))), model
    ).collect():
        is_toxic = row.doc_id % 5 == 0
        assert row.score > 0.9 if is_toxic else row.score < 0.1
        assert bool(row.terms) == is_toxic == (row.evidence[0].doc_id % 5 == 0)
        assert all(term.rstrip("*") in row.text.lower() for term in row.terms)
        similarities = [example.cosine for example in row.evidence]
        assert (
            similarities == sorted(similarities, reverse=True)
            and similarities[0] <= 1 + 1e-9
        )
        assert all(example.doc_id < 400 for example in row.evidence)


def test_stemming_matches_unseen_word_forms(spark, model):
    text = f"{generate_text(1, 60)} grumblesnouts and WRETCHLINGS"
    assert toxicity.score(documents(spark, [(1, text)]), model).first().score > 0.5


def test_scores_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(7)
    labels = {id_: int(id_ % 5 == 0 and rng.random() < 0.7) for id_ in range(3000)}
    docs_df = documents(spark, corpus(labels))
    noisy_model = toxicity.fit(
        docs_df,
        create_labels_df(spark, list(labels.items())[:2000]),
        toxicity.TrainingConfig(least_lift=5),
    )
    held_out = toxicity.score(docs_df.filter("doc_id >= 2000"), noisy_model).collect()
    assert np.mean(
        [row.score for row in held_out if row.doc_id % 5 == 0]
    ) == pytest.approx(0.7, abs=0.07)
    assert np.mean([row.score for row in held_out if row.doc_id % 5]) < 0.03


def test_edge_case_rows_score_low_and_are_not_dropped(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (77, "zork, you fnord quux")]),
        "score",
        "terms",
    )
    scored_df = toxicity.score(docs_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    (non_toxic_score,) = {row.score for row in scored_df.collect() if row.doc_id != 77}
    assert 0 < non_toxic_score < 0.01
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model).collect(),
        [row for row in docs_df.collect() if row.doc_id != 77],
    )


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_postings": 1}])
def test_training_example_count_is_capped(spark, bound):
    docs_df = documents(spark, corpus(range(50)))
    labels_df = create_labels_df(spark, [(id_, 1) for id_ in range(50)])
    single_example_model = toxicity.fit(
        docs_df, labels_df, toxicity.TrainingConfig(**bound)
    )
    # The score is the weighted mean of one toxic vote (weight 20) and the prior (rate 0.5, weight 0.5).
    assert toxicity.score(
        documents(spark, [(1, "")]), single_example_model
    ).first().score == pytest.approx(20.25 / 20.5)


def test_fit_and_score_handle_empty_input(spark):
    empty_model = toxicity.fit(documents(spark, []), create_labels_df(spark, []))
    assert toxicity.score(
        documents(spark, [(1, "any text")]), empty_model
    ).first().score == pytest.approx(0.25)
    assert toxicity.score(documents(spark, []), empty_model).collect() == []
