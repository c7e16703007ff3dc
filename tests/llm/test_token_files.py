"""Round-trip tests for writing and reading token files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import pfor
from paysieve.llm.queries import WORD_VOCABULARY
from paysieve.llm.token_files import TokenFile, to_arrow_uri, read_tokens, write_tokens
from paysieve.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)

END_ID = 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "id", "shard")
    write_tokens(docs_df, str(path), Vocabulary.load(WORD_VOCABULARY), end_id=END_ID)
    return path


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 900), st.integers(0, 32), st.integers(0, 32), st.floats(0.1, 100))
def test_blocks_round_trip(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    bits = np.where(rng.random(count) < 0.1, outlier_bits, typical_bits)
    values = rng.integers(0, 1 << bits).astype(np.uint32)
    assert (
        pfor.unpack(pfor.pack(values, percentile))[:count].tolist() == values.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[[7, 100]] = (1 << 32) - 1
    block = pfor.pack(values, 90).values
    assert block[: pfor.HEADER.itemsize].view(pfor.HEADER).tolist() == [
        (1_000_000, 3, 2, 4)
    ]
    assert len(block) == pfor.HEADER.itemsize + 3 * pfor.BLOCK_SIZE // 8 + 2 * 5


def test_edge_case_rows_round_trip_in_id_order(spark, folder):
    rows = read_tokens(spark, str(folder)).orderBy("start").collect()
    expected = [
        (id_, [*reference_token_ids(WORD_VOCABULARY, text), END_ID])
        for id_, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(((row.doc_id, row.ids) for row in rows), expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(id_ for id_, _ in EDGE_CASE_ROWS if id_ is not None),
    ]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )
    assert len(list(folder.glob("*.pfor"))) > 1


def test_arbitrary_token_ranges_can_be_read_without_spark(folder):
    largest_path = max(folder.glob("*.pfor"), key=lambda path: path.stat().st_size)
    with pa.memory_map(str(largest_path)) as stream:
        token_file = TokenFile(stream)
        rng = random.Random(1)
        all_tokens = token_file.tokens(0, token_file.document_starts[-1])
        for start, stop in [
            (0, 0),
            (256, 512),
            *(sorted(rng.sample(range(len(all_tokens)), 2)) for _ in range(20)),
        ]:
            assert (
                token_file.tokens(start, stop).tolist()
                == all_tokens[start:stop].tolist()
            )
        with pytest.raises(IndexError):
            token_file.tokens(0, len(all_tokens) + 1)


def test_partial_file_from_failed_task_is_ignored(spark, folder):
    # Write a truncated file to simulate an executor failing mid-write.
    truncated_path = folder / "part-000000-999999.pfor"
    truncated_path.write_bytes(next(folder.glob("*.pfor")).read_bytes()[:-5])
    assert read_tokens(spark, str(folder)).count() == len(EDGE_CASE_ROWS)
    with pa.memory_map(str(truncated_path)) as stream, pytest.raises(
        ValueError, match="complete"
    ):
        TokenFile(stream)


def test_paths_are_converted_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://made-up/my tokens")
        == to_arrow_uri("s3://made-up/my tokens")
        == "s3://made-up/my%20tokens"
    )
    assert (
        to_arrow_uri("hdfs://made-up:8020/s3a://tokens")
        == "hdfs://made-up:8020/s3a://tokens"
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        Vocabulary.load(WORD_VOCABULARY),
        end_id=END_ID,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
