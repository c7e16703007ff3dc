"""Tests that SimHash fingerprints and connected components match a brute-force reference regardless of tiling."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paysieve.llm import simhash
from paysieve.llm.simhash import SimHash
from paysieve.plans.scratch import Scratch
from tests.comparison import assert_same_rows
from tests.failures import simulate_executor_loss
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(rows, radius):
    """Return each row's ID, its unsigned fingerprint, and the minimum ID in its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for fp in components:
        for other_fp in components:
            if (fp ^ other_fp).bit_count() <= radius and components[
                fp
            ] is not components[other_fp]:
                merged = components[fp] | components[other_fp]
                components.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [
        (id_, fp) for (id_, _), fp in zip(rows, fingerprints, strict=True)
    ]
    return [
        (
            id_,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for id_, fp in doc_fingerprints
    ]


def generate_near_duplicate_chains():
    """Generate chains of single-word edits, plus exact duplicates (about a third of the rows) and edge cases."""
    rng = random.Random(4)
    texts = [generate_text(50, 30)] * 100
    for chain in range(8):
        words = generate_text(chain, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    return [
        *zip(rng.sample(range(100, 1000), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


def test_fingerprint_handles_multiple_shingle_batches():
    text = "a b " * simhash.SHINGLE_BATCH_SIZE * 2 + generate_text(1, 100)
    assert simhash.fingerprint(text.encode(), 5) % 2**64 == reference_fingerprint(
        text, 5
    )


@pytest.mark.parametrize(
    "method",
    [SimHash(), SimHash(radius=0), SimHash(radius=3, cell_size=8, tile_size=3)],
)
def test_components_match_brute_force(spark, method):
    rows = generate_near_duplicate_chains()
    expected = reference_components(rows, method.radius)
    assert (
        len({row[2] for row in expected}) < 0.8 * len({row[1] for row in expected})
    ) == (method.radius > 0)
    components_df = simhash.near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "id", "group"),
        method,
    )
    assert_same_rows(
        (
            (id_, fp % 2**64, component)
            for id_, fp, component in components_df.collect()
        ),
        expected,
    )


def test_tiles_are_bounded_and_paired_only_when_popcounts_are_close(spark):
    rng = random.Random(5)
    # All fingerprints share two thirds of their bits, which skews them into the same cells.
    fingerprints = {
        sum(rng.getrandbits(1) << bit for bit in range(0, 60, 3)) for _ in range(600)
    }
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    with Scratch(spark) as scratch:
        pairs = simhash.tile_pairs(
            fingerprints_df, SimHash(cell_size=50, tile_size=20), scratch
        ).collect()
    assert max(len(tile) for pair in pairs for tile in pair) <= 40
    assert {right[0].bit_count() - left[0].bit_count() for left, right in pairs} == {
        0,
        1,
        2,
    }
    candidate_pairs = {
        frozenset((a, b)) for left, right in pairs for a in left for b in right
    }
    assert {
        frozenset((a, b))
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= 2
    } <= candidate_pairs


@pytest.mark.usefixtures("large_plans")
def test_deduplication_keeps_one_row_per_component(spark):
    rows = generate_near_duplicate_chains()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "digest", "claim"
    )
    with simulate_executor_loss(spark):
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
    deduplicated_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and set(deduplicated_rows) <= set(
        docs_df.collect()
    )
    # Two unrelated documents share ID 3, so that ID appears twice in the output.
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [3, *{row[2] for row in reference_components(rows, 2)}]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        simhash.near_duplicates(empty_df).collect()
        == simhash.drop_near_duplicates(empty_df).collect()
        == []
    )
