"""Credential detection and redaction.

Each task builds a trigram index over its current chunk of texts and runs a rule's regex only on the candidates that the
index returns, so additional rules are cheap. A rule with no required trigrams scans every text. No shuffle is
needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import trigrams
from paysieve.llm.columns import PassthroughColumns, named
from paysieve.llm.ragged import Ragged
from paysieve.llm.tasks import Columns, with_text_results

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Matches are leftmost and non-overlapping, using `re.ASCII` semantics.

    A match is discarded if its capture `group` is shorter than `least_length`. Scanning resumes after that match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:-?[^-])*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----|(?:\s+[A-Za-z0-9+/=]{40,})*)",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Rule("gitlab", r"\bglpat-[\w-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{24,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
    # Quoted passwords with symbols that "assign" doesn't match. Skips values that start like a placeholder or mask.
    Rule(
        "quoted_password",
        r"""(?i)(?:password|passwd)["']? *[:=] *(["'])(?![$<{%*])(?![\w+/.=-]*\1)[^\s"']{8,}\1""",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` of each match. Offsets are in code points.

    Matches are sorted by start offset, then by rule order. Matches from different rules may overlap. Null or empty
    texts have no matches.
    """
    rules = tuple(rules)
    schema = "secrets array<struct<kind:string, start:int, end:int>>"
    return with_text_results(
        docs, text, lambda texts: [_get_scanner(rules).scan(texts)], schema
    )


def redact(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    length: str | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single `marker`.

    If `length` names a column, it is updated to the redacted length in code points. Rows without secrets (including
    null or empty texts) and all other columns are unchanged.
    """
    rules, passthrough = tuple(rules), PassthroughColumns(docs)

    def redact_chunk(texts: Ragged) -> Columns:
        matches = enumerate(_get_scanner(rules).scan(texts))
        return [
            [
                _redact_spans(_decode_row(texts, row), spans, marker) if spans else None
                for row, spans in matches
            ]
        ]

    texts_df = docs.select(*passthrough.packed, named(text).alias("text"))
    redacted_df = with_text_results(texts_df, "text", redact_chunk, "redacted string")
    new_values = {text: F.col("redacted"), length: F.length("redacted")}
    aliases = dict(zip(docs.columns, passthrough.aliases, strict=True))
    updates = {
        aliases[name]: F.coalesce(value, aliases[name])
        for name, value in new_values.items()
        if name
    }
    return redacted_df.withColumns(updates).select(*passthrough.unpacked)


class Scanner:
    """Scans texts for secrets using a compiled regex and a trigram prefilter for each rule."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (
                rule,
                re.compile(rule.pattern, re.ASCII),
                trigrams.build_trigram_query(rule.pattern),
            )
            for rule in rules
        ]
        query_trigrams = (trigrams.trigrams_in(query) for _, _, query in self._rules)
        self._indexer = trigrams.TrigramIndexer(set().union(*query_trigrams))

    def scan(self, texts: Ragged) -> list[list[Span]]:
        """Return the spans of the secrets in each text, sorted by start offset."""
        postings = self._indexer.index(texts)
        spans_by_row = [[] for _ in range(texts.size)]
        for rule, pattern, query in self._rules:
            for row in trigrams.find_candidates(query, postings, texts.size).tolist():
                for match in pattern.finditer(_decode_row(texts, row)):
                    if match[0] and len(match[rule.group] or "") >= rule.least_length:
                        spans_by_row[row].append((rule.kind, *match.span()))
        return [sorted(spans, key=itemgetter(1)) for spans in spans_by_row]


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _decode_row(texts: Ragged, row: int) -> str:
    return texts.at(row).tobytes().decode()


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, redacted_end = [], 0
    for _, start, end in spans:
        if start >= redacted_end:
            parts += [text[redacted_end:start], marker]
        redacted_end = max(redacted_end, end)
    return "".join([*parts, text[redacted_end:]])
