"""Tests that BPE encoding matches the reference tokenizers and that decoding restores the original text."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import bpe, pretokens, vocabulary
from paysieve.llm.queries import (
    BYTE_VOCABULARY,
    MULTILINGUAL_VOCABULARY,
    WORD_VOCABULARY,
)
from paysieve.llm.vocabulary import Encoder, Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    as_lists,
    as_ragged_bytes,
    documents,
    reference_token_ids,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'.,s1aSİΣé²語🙂 ̸́क़\x1c=",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "ᄀ",
    "ᅡ",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@pytest.fixture(
    scope="module", params=[BYTE_VOCABULARY, MULTILINGUAL_VOCABULARY, WORD_VOCABULARY]
)
def named_encoder(request):
    return request.param, Encoder(Vocabulary.load(request.param))


@pytest.fixture(scope="module")
def multilingual():
    return Vocabulary.load(MULTILINGUAL_VOCABULARY)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=6))
def test_pretokenized_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert as_lists(encoder.encode(as_ragged_bytes(texts))) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_splits_plain_text_into_pretokens():
    pieces, piece_indices = pretokens.split(
        as_ragged_bytes(["Él paid  12,50.\n\nThen left"])
    )
    expected = ["Él", " paid", " ", " 12", ",", "50", ".", "\n", "\n", "Then", " left"]
    assert [
        piece.decode() for piece in pieces.take(piece_indices.values).to_pylist()
    ] == expected


@pytest.mark.parametrize("capacity", [20, 200])
def test_full_cache_does_not_change_token_ids(monkeypatch, capacity):
    monkeypatch.setattr(vocabulary, "CACHED_PIECES", capacity)
    encoder = Encoder(Vocabulary.load(BYTE_VOCABULARY))
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert as_lists(encoder.encode(as_ragged_bytes([text]))) == [
            reference_token_ids(BYTE_VOCABULARY, text)
        ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load(BYTE_VOCABULARY).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(definition)
    text = "One,two\nthree"
    assert as_lists(
        Encoder(Vocabulary(tokenizer_json.encode())).encode(as_ragged_bytes([text]))
    ) == [Tokenizer.from_str(tokenizer_json).encode(text).ids]


def test_token_ids_and_offsets_match_reference_on_edge_cases(spark, multilingual):
    reference_tokenizer = Tokenizer.from_buffer(multilingual.definition)
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "IDS", "starts"),
        multilingual,
        offsets=True,
    )
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "_carried_0",
        "a.b`c",
        "ids",
        "n_tokens",
        "starts",
        "ends",
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    rows = encoded_df.collect()
    assert_same_rows((row[:2] for row in rows), EDGE_CASE_ROWS)
    for row in rows:
        assert row.ids == reference_token_ids(
            MULTILINGUAL_VOCABULARY, row.text
        ) and row.n_tokens == len(row.ids)
        assert (
            list(zip(row.starts, row.ends, strict=True))
            == reference_tokenizer.encode(row.text or "").offsets
        )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, MULTILINGUAL_VOCABULARY])
def test_encode_decode_round_trip(spark, name):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    vocab = Vocabulary.load(name)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert [
        row.decoded for row in bpe.decode(bpe.encode(docs_df, vocab), vocab).collect()
    ] == texts
    assert [
        row.decoded_bytes.decode() for row in bpe.round_trip(docs_df, vocab).collect()
    ] == texts


def test_partial_characters_and_unknown_ids_decode_to_replacement_character(spark):
    ids = reference_token_ids(BYTE_VOCABULARY, "a🙂")
    windows_df = table(
        spark,
        [(ids[:2],), (ids[2:],), ([None, -1, 10**9],), (None,), ([],)],
        "ids array<int>",
    )
    rows = bpe.decode(windows_df, Vocabulary.load(BYTE_VOCABULARY)).collect()
    assert [row.decoded for row in (rows[0], *rows[2:])] == ["a�", "�" * 3, "", ""]
    assert (rows[0].decoded_bytes + rows[1].decoded_bytes).decode() == "a🙂"


def test_empty_input_returns_no_rows(spark, multilingual):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), multilingual), multilingual
        ).collect()
        == []
    )


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), Vocabulary.load(WORD_VOCABULARY))
