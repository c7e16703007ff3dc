"""I-Match fingerprints (Chowdhury et al., 2002) over randomised lexicons (Kolcz, Chowdhury and Alspector, 2004).

The lexicon excludes terms that are too common to distinguish texts, and very rare terms, which are mostly typos,
dates and ids. A signature is the hash of a text's sorted distinct terms in one random subset of the lexicon, so it
is unaffected by edits to terms outside that subset. The implementation uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.columns import PassthroughColumns, text_or_empty
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import materialize

# Fraction of the lexicon sampled for each subset. The first is the full lexicon and detects duplicates. Smaller
# subsets tolerate progressively larger edits, so similarity decreases gradually.
SUBSET_FRACTIONS = tuple(0.75**step for step in range(24))


@dataclass(frozen=True)
class Lexicon:
    """A table of 64-bit `term` hashes. For small lexicons, `listed` also holds the hashes on the driver."""

    terms: DataFrame
    listed: list[int] | None


def build_lexicon(
    docs: DataFrame,
    *,
    idf_band: tuple[float, float] = (3.0, 6.2),
    text: str = "text",
    most_listed: int = 100_000,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, ln(documents / documents with the term), is within `idf_band`.

    A term is a lowercased run of letters and digits. The default band keeps terms with a document frequency between
    1 in 500 and 1 in 20, counting null and duplicate documents. Lexicon size depends on document length, not on the
    number of documents. Empty input produces an empty lexicon.
    """
    doc_freqs = (
        docs.select(F.explode(_distinct_terms(text)).alias("term"))
        .groupBy("term")
        .count()
    )
    terms = materialize(
        doc_freqs.filter(
            F.log(docs.count() / F.col("count")).between(*idf_band)
        ).select("term")
    )
    return Lexicon(
        terms,
        [term for (term,) in terms.collect()] if terms.count() <= most_listed else None,
    )


def with_signatures(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    text: str = "text",
    name: str = "signatures",
    shares: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add an array column with one signature per subset, null where the text has no terms in that subset.

    Identical texts get identical signatures. A text with fewer than `min_terms` lexicon terms falls back to all of its
    terms, since unrelated short texts would otherwise collide. A null, empty or wordless text gets only nulls.

    If `lexicon.listed` is set, no shuffle is needed. Otherwise the lexicon is joined to the terms, with equal results.
    """
    passthrough = PassthroughColumns(docs, without=[name])
    df = _with_terms_in_lexicon(
        docs.select(*passthrough.packed, _distinct_terms(text).alias("terms")), lexicon
    )
    signature_terms = F.when(
        F.size("in_lexicon") >= min_terms, F.col("in_lexicon")
    ).otherwise(F.col("terms"))
    df = df.select(*passthrough.aliases, F.sort_array(signature_terms).alias("terms"))

    def sample_terms(index: int, fraction: float) -> Column:
        max_hash = round(fraction * (2**64 - 1)) - 2**63
        salt = F.lit(seed * len(shares) + index)
        return (
            F.filter("terms", lambda term: F.xxhash64(term, salt) <= max_hash)
            if fraction < 1
            else F.col("terms")
        )

    subsets = F.array(
        *(sample_terms(index, fraction) for index, fraction in enumerate(shares))
    )
    signatures = F.transform(
        subsets, lambda terms: F.when(F.size(terms) > 0, F.xxhash64(terms))
    )
    return df.select(*passthrough.unpacked, signatures.alias(name))


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a dash-separated string of hexadecimal values."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), "-", ""
        )
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null, or 1 if all are null."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    match_count = F.size(F.filter(matches, lambda is_equal: is_equal))
    return F.coalesce(
        F.try_divide(match_count, F.size(F.array_compact(matches))), F.lit(1.0)
    )


def _distinct_terms(text: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _with_terms_in_lexicon(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    if lexicon.listed is not None:
        # Spark converts the IN list to a hash set. Building it as SQL takes one JVM call instead of one per term.
        predicate = (
            f"term IN ({', '.join(f'{term}L' for term in lexicon.listed)})"
            if lexicon.listed
            else "false"
        )
        return df.withColumn(
            "in_lexicon", F.expr(f"filter(terms, term -> {predicate})")
        )
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    matched = skew_join(
        df.select("row", F.explode("terms").alias("term")),
        lexicon.terms,
        ["term"],
        "left_semi",
    )
    terms_by_row = matched.groupBy("row").agg(
        F.collect_list("term").alias("in_lexicon")
    )
    return df.join(terms_by_row, "row", "left").withColumn(
        "in_lexicon", F.coalesce("in_lexicon", F.array())
    )
