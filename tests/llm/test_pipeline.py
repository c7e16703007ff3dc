"""Tests for the output of each corpus pipeline stage. The toxic text and the credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from paysieve.llm.queries import MULTILINGUAL_VOCABULARY
from paysieve.plans.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import corpus, create_labels_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BASE_DOCS = dict(corpus(range(100, 400)))
INJECTED_DOCS = [
    (500, BASE_DOCS[101]),
    (501, BASE_DOCS[102].replace("an", "AN")),
    (502, f"{generate_text(7, 9)} password=invented"),
]


def write_corpus(spark, data_dir, rows, labels):
    sources = ("large", "large", "large", "small", None)
    rows_with_metadata = [
        (doc_id, text, None, sources[(doc_id or 0) % 7 % 5], text and len(text) or None)
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows_with_metadata, SCHEMA),
        "score",
        "fingerprint",
        "position",
        "redacted",
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows, followed by the output rows of each stage."""
    rows = [*BASE_DOCS.items(), *INJECTED_DOCS, *EDGE_CASE_ROWS]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 350)]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def count_removed_docs(before, after):
    return Counter(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_removes_only_toxic_documents(stages):
    assert count_removed_docs(*stages[0:2]) == Counter(range(100, 400, 5)) and set(
        stages[1]
    ) <= set(stages[0])


def test_deduplication_keeps_one_document_per_group(stages):
    blank_doc_ids = [1, 2, None]
    duplicate_row_ids = [4]
    assert count_removed_docs(*stages[1:3]) == Counter(
        [500, 501, *blank_doc_ids, *duplicate_row_ids]
    )


def test_only_secrets_are_redacted(stages):
    (redacted_row,) = set(stages[3]) - set(stages[2])
    assert (
        redacted_row.text == f"{generate_text(7, 9)} [REDACTED]"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert len(stages[3]) == len(stages[2])


def test_mixing_upsamples_small_sources(stages):
    before, after = (Counter(row.source for row in rows) for rows in stages[3:5])
    assert (
        after["small"] > before["small"]
        and after["large"] < before["large"]
        and set(stages[4]) <= set(stages[3])
    )


def test_every_mixed_document_is_tokenized(stages):
    expected = Counter(
        (row.doc_id, *reference_token_ids(MULTILINGUAL_VOCABULARY, row.text))
        for row in stages[4]
    )
    assert Counter((row.doc_id, *row.ids) for row in stages[5]) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
