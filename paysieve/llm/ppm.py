"""Score texts using prediction by partial matching (Cleary and Witten, 1984) with escape method C (Moffat, 1990).

Each byte is predicted from the longest context in which it was observed. Every longer context adds an escape cost,
using its number of distinct symbols as the escape count, and excludes its symbols from the next shorter context.

A context's symbols are a subset of its parent's, where the parent is the context without its oldest byte. In a
pretrained model, exclusion therefore rescales the parent's remaining probabilities by a single factor, which is
included in the stored escape cost.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.adaptive import ALPHABET_SIZE, code_lengths
from paysieve.llm.columns import PassthroughColumns, named
from paysieve.llm.hashtable import HashTable
from paysieve.llm.ragged import Ragged
from paysieve.llm.tasks import Columns, summarize_texts, with_text_results
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import materialize

# Sentinel bytes that never occur in UTF-8. START pads the context before a text, and END is the end-of-text symbol.
START, END = 0xFE, 0xFF
# An n-gram is a context plus its next symbol, packed into a 64-bit integer with the symbol in the lowest byte.
MAX_ORDER = 6
COUNT_BATCH_SIZE = 1 << 22
SCORE_BATCH_SIZE = 1 << 16

# Code lengths are fixed-point integers, so their sums don't depend on the order of addition.
UNITS_PER_BIT = 1 << 26
UNSEEN_SYMBOL_COST = 8 * UNITS_PER_BIT
OUTPUT_COLUMNS = ("code_bits", "score")


@dataclass(frozen=True)
class PpmModel:
    """A trie of byte contexts with one row per `node`, encoded as a leading 1 bit followed by the context bytes.

    `symbol_costs` maps each symbol observed after the context to its code length; `escape_cost` applies to all others.
    `mass` is the sum of the symbol counts and the escape count.
    """

    nodes: DataFrame
    order: int


def train(docs: DataFrame, *, order: int = 4, text: str = "text") -> PpmModel:
    """Train a PPM model on contexts of up to `order` bytes. A null or empty text contributes only the END symbol.

    N-gram counts are pre-aggregated within each task before the shuffle, and no later group exceeds 256 rows.
    """
    _check_order(order)

    def count_ngrams(chunks: Iterator[Ragged]) -> Iterator[Columns]:
        for texts in chunks:
            for grams in _iter_gram_batches(texts, order, COUNT_BATCH_SIZE):
                yield np.unique(grams.values, return_counts=True)

    partial_counts = summarize_texts(
        docs, text, count_ngrams, "gram bigint, count bigint"
    )
    gram_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    depth, gram = F.col("depth"), F.col("gram")
    edges = (
        _explode_depths(gram_counts, order)
        .groupBy(
            "node",
            "symbol",
            F.when(depth > 0, _context_node(gram, depth - 1))
            .otherwise(0)
            .alias("parent"),
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("mass", F.sum(F.col("count") + 1).over(Window.partitionBy("node")))
    )
    edges = materialize(edges)
    parent_edges = edges.selectExpr(
        "node AS parent", "symbol", "count AS parent_count", "mass AS parent_mass"
    )
    # The root's parent is a uniform model: each symbol has a count of 1 and there is no escape.
    parent_mass = F.coalesce(F.max("parent_mass"), F.lit(ALPHABET_SIZE))
    excluded_mass = F.sum(F.coalesce("parent_count", F.lit(1)))
    escape = F.count("*") / F.max("mass") * parent_mass / (parent_mass - excluded_mass)
    symbol_costs = F.map_from_entries(
        F.collect_list(F.struct("symbol", _cost(F.col("count") / F.col("mass"))))
    )
    by_node = edges.join(parent_edges, ["parent", "symbol"], "left").groupBy("node")
    nodes = by_node.agg(F.max("mass"), _cost(escape), symbol_costs).toDF(
        "node", "mass", "escape_cost", "symbol_costs"
    )
    return PpmModel(materialize(nodes), order)


def score(
    docs: DataFrame,
    model: PpmModel,
    *,
    text: str = "text",
    most_broadcast_edges: int = 1 << 21,
) -> DataFrame:
    """Replace the text column with `code_bits` (code length including END) and `score` (log10 probability).

    A null or empty text is scored on the END symbol alone. A model trained on no documents assigns 8 bits per symbol.

    A trie with at most `most_broadcast_edges` (context, symbol) pairs, about 40 bytes each, is broadcast to avoid a
    shuffle. For a larger trie, the most frequent contexts are broadcast up to that limit, and only the n-grams they
    don't cover are joined to the model. Both strategies give identical results.
    """
    passthrough = PassthroughColumns(docs, without=(text, *OUTPUT_COLUMNS))
    num_edges = model.nodes.agg(_edge_count()).first()[0] or 0
    texts = docs.select(*passthrough.packed, named(text).alias("text"))
    if num_edges <= most_broadcast_edges:
        scored = _compute_costs_map_side(texts, model)
    else:
        scored = _compute_costs_with_join(
            texts, model, _most_frequent_contexts(model, most_broadcast_edges)
        )
    return scored.select(
        *passthrough.unpacked, *_score_columns(F.col("cost") / UNITS_PER_BIT)
    )


def score_adaptively(
    docs: DataFrame, *, order: int = 4, text: str = "text"
) -> DataFrame:
    """Like `score`, but encode each text with its own adaptive model, which starts empty and updates on each symbol.

    This measures repetition within a text, in any language and without training. A null or empty text costs 8 bits
    for the END symbol. No shuffle is needed. A task uses up to 200 bytes of memory per byte of its longest text.
    """
    _check_order(order)

    def compute_bits(chunk: Ragged) -> Columns:
        batches = (
            next(_iter_gram_batches(texts, order, sys.maxsize))
            for texts in chunk.chunks(SCORE_BATCH_SIZE)
        )
        return [
            np.concatenate(
                [
                    np.bincount(grams.owners, code_lengths(grams, order))
                    for grams in batches
                ]
            )
        ]

    passthrough = PassthroughColumns(docs, without=(text, *OUTPUT_COLUMNS))
    scored = with_text_results(
        docs.select(*passthrough.packed, named(text).alias("text")),
        "text",
        compute_bits,
        "bits double",
    )
    return scored.select(*passthrough.unpacked, *_score_columns(F.col("bits")))


class Trie:
    """An in-memory index of some or all of a model's nodes."""

    def __init__(self, rows: DataFrame):
        entries = (
            F.map_keys("symbol_costs").alias("symbols"),
            F.map_values("symbol_costs").alias("costs"),
        )
        table = rows.select("node", "escape_cost", *entries).toArrow()
        nodes = table["node"].to_numpy()
        symbols = Ragged.of_lists(table["symbols"])
        self._nodes = HashTable(nodes)
        self._edges = HashTable(nodes[symbols.owners] << 8 | symbols.values)
        # The trailing zeros are defaults for lookup misses (index -1). Escaping from an unseen context costs nothing.
        self._escape_costs = np.append(table["escape_cost"].to_numpy(), 0)
        self._symbol_costs = np.append(Ragged.of_lists(table["costs"]).values, 0)

    def costs_without_escape(
        self, grams: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's code length in its `depth`-byte context (0 if unseen) and a mask of the escapes."""
        indices = self._edges.find(_suffixes(grams, depth + 1))
        return self._symbol_costs[indices], indices < 0

    def costs(self, grams: np.ndarray, depth: int) -> np.ndarray:
        """Return each symbol's code length given the last `depth` bytes of its context, backing off on escapes."""
        if depth < 0:
            return np.full(len(grams), UNSEEN_SYMBOL_COST)
        costs, is_escape = self.costs_without_escape(grams, depth)
        context_indices = self._nodes.find(_suffixes(grams[is_escape] >> 8, depth))
        costs[is_escape] = self._escape_costs[context_indices] + self.costs(
            grams[is_escape], depth - 1
        )
        return costs


def _check_order(order: int) -> None:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}, not {order}")


def _score_columns(bits: Column) -> list[Column]:
    return [bits.alias("code_bits"), (-math.log10(2) * bits).alias("score")]


def _compute_costs_map_side(texts: DataFrame, model: PpmModel) -> DataFrame:
    broadcast_trie = texts.sparkSession.sparkContext.broadcast(Trie(model.nodes))
    order = model.order

    def compute_costs(chunk: Ragged) -> Columns:
        batches = _iter_gram_batches(chunk, order, SCORE_BATCH_SIZE)
        return [
            sum(
                grams.sums(broadcast_trie.value.costs(grams.values, order))
                for grams in batches
            )
        ]

    return with_text_results(texts, "text", compute_costs, "cost bigint")


def _most_frequent_contexts(model: PpmModel, max_edges: int) -> DataFrame:
    """Select the most frequent highest-order nodes, with at most `max_edges` edges in total.

    Nodes are bucketed by log mass and selected in whole buckets, so only a small histogram is collected.
    """
    leaves = model.nodes.filter(F.col("node") >= 1 << 8 * model.order).withColumn(
        "class", F.floor(8 * F.log2("mass"))
    )
    buckets = sorted(leaves.groupBy("class").agg(_edge_count()).collect(), reverse=True)
    cumulative_edges = accumulate(count for _, count in buckets)
    excluded = (
        bucket
        for (bucket, _), count in zip(buckets, cumulative_edges, strict=True)
        if count > max_edges
    )
    return leaves.filter(F.col("class") > next(excluded, 0))


def _compute_costs_with_join(
    texts: DataFrame, model: PpmModel, common_nodes: DataFrame
) -> DataFrame:
    broadcast_trie = texts.sparkSession.sparkContext.broadcast(Trie(common_nodes))
    order = model.order

    def compute_common_costs(chunk: Ragged) -> Columns:
        common_cost, rare_batches = 0, []
        for grams in _iter_gram_batches(chunk, order, SCORE_BATCH_SIZE):
            costs, is_rare = broadcast_trie.value.costs_without_escape(
                grams.values, order
            )
            common_cost += grams.sums(costs)
            rare_batches.append(grams.filter(is_rare))
        values, offsets = zip(*rare_batches, strict=True)
        return common_cost, Ragged(np.concatenate(values), sum(offsets)).to_lists()

    partial_costs = with_text_results(
        texts, "text", compute_common_costs, "common_cost bigint, rare array<bigint>"
    )
    rows = materialize(
        partial_costs.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_grams = rows.select("row", F.explode("rare").alias("gram"))

    paths = skew_join(
        materialize(_explode_depths(rare_grams.select("gram").distinct(), order)),
        model.nodes,
        ["node"],
    )
    node_costs = F.struct(
        "depth",
        F.try_element_at("symbol_costs", "symbol").alias("symbol_cost"),
        "escape_cost",
    )
    gram_cost = F.aggregate(
        F.array_sort(F.collect_list(node_costs)),
        F.lit(UNSEEN_SYMBOL_COST).cast("bigint"),
        lambda acc, node: F.coalesce(
            node["symbol_cost"], acc + node["escape_cost"], acc
        ),
    )
    scored = skew_join(
        rare_grams,
        materialize(paths.groupBy("gram").agg(gram_cost.alias("cost"))),
        ["gram"],
        "inner",
    )
    rare_costs = scored.groupBy("row").agg(F.sum("cost").alias("rare_cost"))
    return rows.join(rare_costs, "row", "left").withColumn(
        "cost", F.col("common_cost") + F.zeroifnull("rare_cost")
    )


def _iter_gram_batches(texts: Ragged, order: int, batch_size: int) -> Iterator[Ragged]:
    """Yield batches of n-grams, one per byte and END symbol. Each batch has one sequence per text, often empty."""
    prefix, suffix = bytes([START]) * 7, bytes([END])
    stream = b"".join(
        prefix + texts.at(i).tobytes() + suffix for i in range(texts.size)
    )
    windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=(1,))
    offsets = texts.offsets + np.arange(texts.size + 1)
    for start in range(0, len(windows), batch_size):
        grams = windows[start : start + batch_size] & (1 << 8 * (order + 1)) - 1
        grams = grams[grams & 0xFF != START]
        yield Ragged(grams, offsets.clip(0, len(grams)))
        offsets = offsets - len(grams)


def _suffixes(packed: np.ndarray, length: int) -> np.ndarray:
    """Return the last `length` bytes of each value, prefixed with a 1 bit."""
    leading_bit = 1 << 8 * length
    return packed & (leading_bit - 1) | leading_bit


def _explode_depths(grams: DataFrame, order: int) -> DataFrame:
    """Explode each `gram` into one row per `depth`, adding its `symbol` and the context `node` at that depth."""
    exploded = grams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    return exploded.withColumns(
        {
            "node": _context_node(F.col("gram"), F.col("depth")),
            "symbol": F.col("gram") % ALPHABET_SIZE,
        }
    )


def _context_node(gram: Column, depth: Column) -> Column:
    leading_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * depth)
    return F.shiftright(gram, 8) % leading_bit + leading_bit


def _edge_count() -> Column:
    return F.sum(F.size("symbol_costs"))


def _cost(probability: Column) -> Column:
    return F.rint(-F.log2(probability) * UNITS_PER_BIT).cast("bigint")
