"""Tests that I-Match signatures depend on exactly the terms in the lexicon."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysieve.llm import imatch
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, f"Everywhere, {generate_text(doc_id, 200)}")
        for doc_id in range(100, 160)
    ),
]
IDF_RANGE = (1.0, 3.5)


def spark_hash(*values):
    """Compute Spark's `xxhash64` over byte strings, seeding each hash with the previous one."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def extract_term_hashes(text):
    return {
        spark_hash(word.encode())
        for word in re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())
    }


def expected_lexicon():
    doc_freqs = Counter(term for _, text in ROWS for term in extract_term_hashes(text))
    return {
        term
        for term, count in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(len(ROWS) / count) <= IDF_RANGE[1]
    }


def expected_signatures(text, lexicon):
    terms = extract_term_hashes(text)
    selected_terms = sorted(terms & lexicon if len(terms & lexicon) >= 5 else terms)
    for index, fraction in enumerate(imatch.SUBSET_FRACTIONS):
        term_bytes = (
            term.to_bytes(8, "little", signed=True) for term in selected_terms
        )
        subset = [
            term
            for term in term_bytes
            if spark_hash(term, index.to_bytes(4, "little")) / 2**64 + 0.5 <= fraction
        ]
        yield spark_hash(*subset) if subset else None


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(documents(spark, ROWS), idf_band=IDF_RANGE)


def test_lexicon_contains_terms_within_idf_range(lexicon):
    assert (
        set(lexicon.listed) == expected_lexicon()
        and spark_hash(b"everywhere") not in lexicon.listed
    )


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("most_listed", [100_000, 0])
def test_edge_case_signatures_with_inlined_and_joined_lexicon(spark, most_listed):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "signatures", "terms", "term", "row", "in_lexicon"
    )
    signatures_df = imatch.with_signatures(
        docs_df,
        imatch.build_lexicon(docs_df, idf_band=IDF_RANGE, most_listed=most_listed),
    )
    terms = expected_lexicon()
    expected = [
        (doc_id, "terms", list(expected_signatures(text, terms)))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        signatures_df.select("doc_id", "terms", "signatures").collect(), expected
    )
    assert "Python" not in get_physical_plan(signatures_df) and (
        "Exchange" in get_physical_plan(signatures_df)
    ) == (most_listed == 0)


def test_similarity_decreases_with_larger_edits(spark, lexicon):
    def generate_variants(words, other_words):
        yield "same terms", f"EVERYWHERE {' '.join(reversed(words * 2))} typo123!"
        yield "small edit", " ".join(words[:190] + other_words[190:])
        yield "half", " ".join(words[:100] + other_words[100:])
        yield "unrelated", " ".join(other_words)

    texts = [
        (generate_text(doc_id, 200), generate_text(doc_id + 1, 200))
        for doc_id in range(100, 150)
    ]
    rows = [
        (edit, text, variant)
        for text, other in texts
        for edit, variant in generate_variants(text.split(), other.split())
    ]
    pairs_df = table(
        spark,
        [*rows, ("wordless", None, "?"), ("one wordless", "", "a")],
        "edit string, a string, b string",
    )
    for column in "ab":
        pairs_df = imatch.with_signatures(pairs_df, lexicon, text=column, name=column)
    similarity = dict(
        pairs_df.groupBy("edit")
        .agg(F.avg(imatch.signature_similarity(F.col("a"), F.col("b"))))
        .collect()
    )
    assert (
        1
        == similarity["same terms"]
        == similarity["wordless"]
        > similarity["small edit"]
        > similarity["half"]
        > 2 * similarity["unrelated"]
    )
    assert similarity["one wordless"] == 0


def test_empty_tables(spark):
    empty_lexicon = imatch.build_lexicon(documents(spark, []))
    assert imatch.with_signatures(documents(spark, []), empty_lexicon).collect() == []
    signatures_df = imatch.with_signatures(
        documents(spark, [(1, "a b"), (2, None)]), empty_lexicon, shares=[1, 1]
    )
    text_signature, null_signature = (
        text
        for (text,) in signatures_df.select(
            imatch.format_signatures(F.col("signatures"))
        ).collect()
    )
    assert re.fullmatch(r"([0-9a-f]+)-\1", text_signature) and null_signature == "-"
