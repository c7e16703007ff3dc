"""Tests that the trigram-indexed secret scan never misses a regex match. All credentials in this file are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import secret_scan, trigrams
from paysieve.llm.secret_scan import RULES, Rule, Scanner
from paysieve.llm.trigrams import ANY_TEXT, AllOf, AnyOf, build_trigram_query
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    as_ragged_bytes,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

FAKE_SECRETS = {
    "assign": "API_Key' : 'not-a-real-key",
    "access": "AKIA" + "X" * 12,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_test_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Bearer " + "x" * 24,
    "url_password": "://nobody:nothing@",
    "quoted_password": "password: 'n0t@real!word'",
}

ATOMS = st.sampled_from(r"a b ab abc Ba é . [ab] [a-c] [^a] \w \b (?=a) (?<!b)".split())
PATTERNS = st.recursive(
    ATOMS,
    lambda parts: st.lists(parts, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, parts, parts)
    | st.builds("(?i:{})".format, parts)
    | st.builds(
        "({}){}".format,
        ATOMS,
        st.sampled_from(["?", "*", "+", "+?", "{2}", "{2,3}", "{4}"]),
    ),
    max_leaves=6,
)


def brute_force_scan(text, rules=RULES):
    matches = (
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    )
    valid_matches = (
        (rule, match)
        for rule, match in matches
        if len(match[rule.group]) >= (rule.least_length or 1)
    )
    return sorted(
        ((rule.kind, *match.span()) for rule, match in valid_matches),
        key=lambda span: span[1],
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(PATTERNS, st.lists(st.text("aAbBcé ", max_size=14), min_size=5, max_size=20))
def test_indexed_scan_matches_full_scan(pattern, texts):
    rules = [Rule("any", pattern)]
    assert Scanner(rules).scan(as_ragged_bytes(texts)) == [
        brute_force_scan(text, rules) for text in texts
    ]


def test_trigram_query_reflects_regex_structure():
    def all_of(*parts):
        return AllOf(frozenset(parts))

    assert build_trigram_query("ABCD.*xyz") == all_of(b"abc", b"bcd", b"xyz")
    assert build_trigram_query("ab[cd]|wxyz") == AnyOf(
        frozenset({all_of(b"abc"), all_of(b"abd"), all_of(b"wxy", b"xyz")})
    )
    assert build_trigram_query("abc|de") == build_trigram_query("(abc)*") == ANY_TEXT
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == ANY_TEXT
    ] == ["hex"]


def test_index_prunes_non_matching_texts():
    query = build_trigram_query("secret[0-9]")
    texts = as_ragged_bytes(["SECRET1", "sec ret", "", "se", "cret2", "a secret9"])
    postings = trigrams.TrigramIndexer(trigrams.trigrams_in(query)).index(texts)
    assert trigrams.find_candidates(query, postings, texts.size).tolist() == [0, 5]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_each_rule_detects_its_secret_with_code_point_offsets(rule):
    secret = FAKE_SECRETS[rule.kind]
    assert Scanner(RULES).scan(as_ragged_bytes([f"é🙂 {secret} end"])) == [
        [(rule.kind, 3, 3 + len(secret))]
    ]


@pytest.mark.parametrize(
    "label, headers",
    [
        ("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00"),
        ("PGP PRIVATE KEY BLOCK", "Comment: made-up"),
    ],
)
def test_private_key_with_headers_is_fully_matched(label, headers):
    key = f"-----BEGIN {label}-----\n{headers}\n\nbm90IGEga2V5\n-----END {label}-----"
    spans = [("private_key", start, start + len(key)) for start in (0, len(key) + 6)]
    assert Scanner(RULES).scan(as_ragged_bytes([f"{key} then {key}"])) == [spans]


def test_quoted_password_rule_matches_special_characters_and_ignores_placeholders():
    text_with_secret = 'passwd="not-a-real#tail"'
    placeholders = [
        f"password = '{value}'"
        for value in ("${PASSWORD}", "<your-password>", "{{password}}", "********")
    ]
    spans = Scanner(RULES).scan(as_ragged_bytes([text_with_secret, *placeholders]))
    assert spans == [
        [
            ("assign", 0, text_with_secret.index("#")),
            ("quoted_password", 0, len(text_with_secret)),
        ],
        [],
        [],
        [],
        [],
    ]


def test_short_matches_are_dropped_without_rescanning():
    texts = [
        "token=secret : long-enough-value",
        "passwd=1234567",
        "AKIA" + "X" * 11,
        "a" * 31,
        "toKen=long-enough",
    ]
    assert Scanner(RULES).scan(as_ragged_bytes(texts)) == [[]] * len(texts)


def test_find_secrets_handles_edge_cases_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, f"{generate_text(2, 30_000)} token={FAKE_SECRETS['hex']}"),
        (51, " ".join(FAKE_SECRETS.values())),
    ]
    secrets_df = secret_scan.find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets")
    )
    assert "Exchange" not in get_physical_plan(secrets_df)
    spans = [
        (row.doc_id, list(map(tuple, row.secrets))) for row in secrets_df.collect()
    ]
    assert_same_rows(spans, [(id_, brute_force_scan(text)) for id_, text in rows])


def test_redact_merges_overlapping_spans_and_preserves_other_data(spark):
    row_with_secrets = (
        50,
        f"{FAKE_SECRETS['access']} é token={FAKE_SECRETS['hex']}, done",
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, row_with_secrets]), "redacted"
    )
    expected_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (50, "[REDACTED] é [REDACTED], done")]),
        "redacted",
    )
    redacted_df = secret_scan.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(redacted_df.collect(), expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        secret_scan.find_secrets(secret_scan.redact(documents(spark, []))).collect()
        == []
    )
