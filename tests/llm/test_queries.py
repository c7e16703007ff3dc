"""Tests for the corpus queries against the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paysieve.llm import queries, sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.samples import reference_token_ids
from tests.llm.test_language_models import baseline_rows
from tests.llm.test_simhash import reference_components


@pytest.fixture(scope="module")
def rows(sample_dir):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def expected_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def test_nearest_embeddings(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        sql.NEAREST_EMBEDDINGS,
        sample_dir,
    )


def test_stored_token_ids(spark, sample_dir, rows):
    encoded = [
        [*reference_token_ids(queries.WORD_VOCABULARY, text), 2] for _, text in rows
    ]
    rows_with_offsets = zip(
        rows, accumulate(map(len, encoded), initial=0), encoded, strict=False
    )
    expected = [
        (id_, start, len(ids), zlib.crc32(packed(ids)))
        for (id_, _), start, ids in rows_with_offsets
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir).collect(), expected)


def test_language_model_scores(spark, sample_dir, rows):
    scored = queries.language_model_scores(spark, sample_dir).collect()
    expected = baseline_rows(
        rows, [text for id_, text in rows if expected_fold(id_) != 1]
    )
    assert_same_rows(
        ((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored),
        expected,
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    assert all(
        row.held_out == (expected_fold(row.doc_id) == 1) and row.score < 0
        for row in scored
    )
    held_out_bytes = sum(
        len(text.encode()) for id_, text in rows if expected_fold(id_) == 1
    )
    assert sum(row.code_bits for row in scored if row.held_out) / held_out_bytes < 3


def test_bpe_round_trip(spark, sample_dir, rows):
    encoded = (
        (id_, text, reference_token_ids(queries.MULTILINGUAL_VOCABULARY, text))
        for id_, text in rows
    )
    expected = [
        (id_, len(ids), sha256(packed(ids)), sha256(text.encode()))
        for id_, text, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir).collect(), expected)


def test_toxicity_scores(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (expected_fold(row.doc_id) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in scored
    )
    assert all(
        expected_fold(example) != 0
        for row in scored
        for example in re.findall(r"\d+", row.nearest_examples)
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_document_token_counts(spark, sample_dir, rows):
    counts = (
        (id_, text, len(reference_token_ids(queries.BYTE_VOCABULARY, text)))
        for id_, text in rows
    )
    expected = [
        (id_, len(text.encode()), count, count > 512) for id_, text, count in counts
    ]
    assert_same_rows(
        queries.document_token_counts(spark, sample_dir).collect(), expected
    )


def test_source_mixture(spark, sample_dir, rows):
    token_counts = {id_: len(text.encode().split()) + 1 for id_, text in rows}
    mixture_rows = queries.source_mixture(spark, sample_dir).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in mixture_rows)
    for source, weight in {row.source: row.weight for row in mixture_rows}.items():
        source_tokens = sum(
            row.n_tokens for row in mixture_rows if row.source == source
        )
        assert source_tokens == pytest.approx(
            weight * sum(token_counts.values()), abs=max(token_counts.values()) / 2
        )


def test_secret_spans(spark, sample_dir, rows):
    rules = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }

    def summarize_secrets(text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return *(sum(span[0] == kind for span in spans) for kind in rules), sha256(
            serialized.encode()
        )

    actual = queries.secret_spans(spark, sample_dir).collect()
    assert_same_rows(
        (row[:5] for row in actual),
        [(id_, *summarize_secrets(text)) for id_, text in rows],
    )
    assert any(row.n_assign and row.n_hex and "hex:" in row.spans for row in actual)


def test_simhash_components(spark, sample_dir, rows):
    expected = [
        (id_, f"{fingerprint:016x}", component)
        for id_, fingerprint, component in reference_components(rows, 2)
    ]
    assert_same_rows(queries.simhash_components(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("size", [0, 3])
@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.stored_token_ids,
        queries.language_model_scores,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.document_token_counts,
        queries.source_mixture,
        queries.secret_spans,
        queries.simhash_components,
    ],
)
def test_handles_empty_and_all_null_tables(spark, sample_dir, tmp_path, query, size):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        schema = pq.read_schema(f"{sample_dir}/{name}")
        pq.write_table(
            pa.table({field.name: pa.nulls(size, field.type) for field in schema}),
            tmp_path / name,
        )
    assert len(query(spark, str(tmp_path)).collect()) == (
        0 if query is queries.nearest_embeddings else size
    )
