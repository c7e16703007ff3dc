"""Temperature sampling: determine how much of each source a training run reads, and in what order.

A source's weight is its fraction of the tokens raised to an exponent, then normalised. An exponent of 1 keeps the
natural distribution, and 0 weights all sources uniformly. The weights split a token budget into per-source quotas.

Each source is sampled in epochs until its quota is met. Its documents are hashed into blocks, and each epoch uses a
new pseudo-random order for the blocks and for the documents within each block. Running totals are therefore computed
across blocks or within one block, never over all documents of a source, regardless of its size.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.columns import PassthroughColumns, named, row_digest, text_or_empty
from paysieve.plans.joins import skew_join
from paysieve.plans.ordered import with_row_number, running_sum
from paysieve.plans.scratch import Scratch, materialize

OUTPUT_COLUMNS = ("n_tokens", "weight", "exponent", "epoch", "position")
EXPONENT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mixture.

    The exponent is the largest that gives the weights an entropy of `entropy_bits`. If that is unset, `flatten`
    interpolates the target entropy between the natural (0) and uniform (1) distributions. In both cases the exponent
    stays high enough that no source exceeds `max_epochs`. `budget` defaults to the corpus's total token count.
    """

    entropy_bits: float | None = None
    flatten: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0


class SourceSizeHistogram:
    """A histogram of source sizes: the number of sources with each token count."""

    def __init__(self, counts_by_size: Mapping[int, int]):
        sizes = sorted(counts_by_size)
        self.tokens = sum(size * counts_by_size[size] for size in sizes)
        self._shares = np.array(sizes) / self.tokens
        self._counts = np.array([counts_by_size[size] for size in sizes])

    def normaliser(self, exponent: float) -> float:
        """Return the sum of the sources' token fractions, each raised to `exponent`."""
        return float(self._counts @ self._shares**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits, which decreases as the exponent increases."""
        weights = self._shares**exponent / self.normaliser(exponent)
        return float(-self._counts @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the epoch count of the smallest source, which decreases as the exponent increases."""
        return (
            self._shares[0] ** (exponent - 1)
            / self.normaliser(exponent)
            * budget
            / self.tokens
        )

    def exponent_for(self, config: MixConfig, budget: int) -> float:
        """Find the exponent in [0, 1] that best matches the target entropy without exceeding `max_epochs`."""
        if budget > config.max_epochs * self.tokens:
            raise ValueError(
                f"{self.tokens} tokens can't fill a budget of {budget} in {config.max_epochs} epochs"
            )
        natural = self.entropy(1)
        uniform = self.entropy(0)
        target = (
            natural + config.flatten * (uniform - natural)
            if config.entropy_bits is None
            else config.entropy_bits
        )
        if target <= natural:
            return 1.0
        return _bisect(
            lambda x: self.entropy(x) <= target
            and self.most_epochs(x, budget) <= config.max_epochs
        )


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, plus one for the end-of-text token."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"\S+")) + 1


def mix(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents by source weight, returning one row per occurrence with five added columns.

    These are `n_tokens`; the source's `weight` and the `exponent` used to compute it; the zero-based `epoch`; and
    `position`, the fraction of the source's quota consumed at the document's midpoint. When sorted by position, any
    contiguous range contains the sources in proportion to their weights. Quotas are met to within half a document, so
    a source whose quota rounds to zero is omitted.

    `tokens` defaults to `word_count()`. A document counts as at least one token, even if its text or count is null or
    empty. Null is treated as its own source, and duplicate rows are separate documents. The result depends only on
    the rows and the config, not on row order or partitioning.
    """
    passthrough = PassthroughColumns(docs, without=OUTPUT_COLUMNS)
    return _build_mix(docs, passthrough, config, source, tokens).select(
        *passthrough.unpacked, *OUTPUT_COLUMNS
    )


def mix_and_sort(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Return the rows of `mix` sorted by position, with only the input columns."""
    passthrough = PassthroughColumns(docs)
    return (
        _build_mix(docs, passthrough, config, source, tokens)
        .orderBy("position", "digest")
        .select(*passthrough.unpacked)
    )


def _build_mix(
    docs: DataFrame,
    passthrough: PassthroughColumns,
    config: MixConfig,
    source: str,
    tokens: Column | None,
) -> DataFrame:
    """Compute the schedule on a narrow projection, so full documents are shuffled only once, for the final join."""
    digest = row_digest(docs).alias("digest")
    sizes = docs.select(
        digest,
        F.to_json(F.array(named(source))).alias("source"),
        F.greatest(
            (word_count() if tokens is None else tokens).cast("bigint"), F.lit(1)
        ).alias("n_tokens"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.keep(sizes)
        source_totals = scratch.keep(
            sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
        )
        schedule = materialize(
            _build_sampling_schedule(
                sizes, _with_quotas(source_totals, config), config, scratch
            )
        )
    return skew_join(
        schedule,
        docs.select(*passthrough.packed, digest).dropDuplicates(["digest"]),
        ["digest"],
        "inner",
    )


def _with_quotas(source_totals: DataFrame, config: MixConfig) -> DataFrame:
    # Safe to collect: T tokens give fewer than sqrt(2 T) distinct totals, regardless of the number of sources.
    histogram = SourceSizeHistogram(
        dict(source_totals.groupBy("source_tokens").count().collect())
    )
    budget = histogram.tokens if config.budget is None else config.budget
    exponent = histogram.exponent_for(config, budget) if histogram.tokens else 1.0
    weight = F.pow(
        F.col("source_tokens") / histogram.tokens, exponent
    ) / histogram.normaliser(exponent)
    return source_totals.withColumns(
        {
            "weight": weight,
            "exponent": F.lit(exponent),
            "quota": F.rint(weight * budget).cast("bigint"),
        }
    )


def _build_sampling_schedule(
    sizes: DataFrame, quotas: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    seed = F.lit(config.seed)
    n_tokens = F.col("n_tokens")
    quota = F.col("quota")
    docs = with_row_number(
        skew_join(sizes, quotas, ["source"]), ["digest"], ["row"], "copy"
    )
    doc_hash = F.xxhash64(seed, "digest", "copy")
    block = F.pmod(doc_hash, F.ceil(F.col("source_tokens") / config.block_tokens))
    doc_blocks = scratch.keep(
        docs.withColumns({"identity": doc_hash, "block": block}).drop("row", "copy")
    )

    epoch_blocks = scratch.keep(
        doc_blocks.filter(quota > 0)
        .groupBy("source", "block", "source_tokens", "quota")
        .agg(F.sum(n_tokens).alias("block_tokens"))
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(
                    F.lit(0), F.expr("CAST((quota - 1) DIV source_tokens AS int)")
                )
            ),
        )
        .withColumn("turn", F.xxhash64(seed, "source", "epoch", "block"))
    )
    epoch_blocks = running_sum(
        epoch_blocks,
        ["source", "epoch"],
        ["turn"],
        F.col("block_tokens"),
        "epoch_tokens",
    )
    block_start = (
        F.col("epoch") * F.col("source_tokens")
        + F.col("epoch_tokens")
        - F.col("block_tokens")
    )
    sampled_blocks = epoch_blocks.filter(block_start < quota).select(
        "source", "block", "epoch", block_start.alias("block_start")
    )

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        F.xxhash64("epoch", "identity"), "digest"
    )
    cumulative_tokens = F.sum(n_tokens).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (F.col("block_start") + cumulative_tokens - n_tokens / 2) / quota
    schedule = doc_blocks.join(sampled_blocks, ["source", "block"]).withColumn(
        "position", position
    )
    return schedule.filter(F.col("position") <= 1).select("digest", *OUTPUT_COLUMNS)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    while not math.isclose(low, high, rel_tol=0, abs_tol=EXPONENT_TOLERANCE):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
