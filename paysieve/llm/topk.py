"""Exact top-k inner product search with term-at-a-time scoring.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task builds an inverted
index of one shard, accumulates its postings into dense score arrays for one block, and selects the top k rows per
query. Only these local results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paysieve.llm.ragged import Ragged
from paysieve.llm.tasks import configure_executors

# Limits the score matrix of a query batch so that it fits in a core's CPU cache.
MAX_SCORES_PER_BATCH = 1 << 16
# Below this size, the overhead of an extra task outweighs the gain in parallelism.
MIN_POSTINGS_PER_SHARD = 1 << 16


def from_dense(ids: Column, vector: Column) -> list[Column]:
    """Convert a dense vector to `id`, `terms` and `weights` columns, using its indices as the terms."""
    return [
        ids.alias("id"),
        F.transform(vector, lambda _, index: index).alias("terms"),
        vector.alias("weights"),
    ]


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    postings_per_task: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` top-scoring corpus rows per query, as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs need an integer `id` and the arrays `terms` (integers) and `weights`; other columns are ignored. Scores
    are exact 64-bit integers if all weights are integers, and doubles otherwise. Ties are broken by ascending id. Rows
    that share no term with a query, including empty rows, score 0. `skip_own` excludes rows with the query's id.

    Rows with a null, a non-finite number or mismatched array lengths are dropped. Duplicate corpus rows are separate
    candidates. Identical queries are deduplicated, while different queries that share an id are ranked separately.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = corpus.sparkSession
    configure_executors(spark)
    weight_types = (
        df.schema["weights"].dataType.elementType for df in (queries, corpus)
    )
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in weight_types)
        else "double"
    )
    queries, corpus = _prepare_vectors(queries, score_type), _prepare_vectors(
        corpus, score_type
    )

    n_blocks = max(1, math.ceil(_count_postings(queries) / postings_per_task))
    n_postings = _count_postings(corpus)
    min_shards = min(
        math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
        n_postings // MIN_POSTINGS_PER_SHARD,
    )
    n_shards = max(1, min_shards, math.ceil(n_postings / postings_per_task))

    # A result holds at most k copies of a row, so cap duplicates at k to keep them from skewing a shard.
    row_counts = corpus.groupBy(*corpus.columns).agg(
        F.least(F.count("*"), F.lit(k)).cast("int").alias("copies")
    )
    corpus = row_counts.withColumn(
        "id", F.explode(F.array_repeat("id", F.col("copies")))
    ).drop("copies")

    def group_by_cell(
        rows: DataFrame, start: Column, count: int, step: int
    ) -> GroupedData:
        cells = F.sequence(start, start + (count - 1) * step, F.lit(step)).cast(
            "array<int>"
        )
        return (
            rows.withColumn("cell", F.explode(cells))
            .repartitionById(n_blocks * n_shards, "cell")
            .groupBy("cell")
        )

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own)

    query_groups = group_by_cell(
        queries.distinct(), F.pmod("key", F.lit(n_blocks)) * n_shards, n_shards, 1
    )
    corpus_groups = group_by_cell(
        corpus, F.pmod("key", F.lit(n_shards)), n_blocks, n_shards
    )
    schema = f"query_id bigint, query_key bigint, id bigint, score {score_type}"
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "id"
    )
    return (
        query_groups.cogroup(corpus_groups)
        .applyInArrow(search_cell, schema)
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


class Postings:
    """Inverted index from each term to its rows and weights. Weights of a term repeated within a row are summed."""

    def __init__(self, rows: pa.Table):
        terms = Ragged.of_lists(rows["terms"])
        weights = Ragged.of_lists(rows["weights"]).values
        order = np.argsort(terms.values, kind="stable")
        term_ids = terms.values[order]
        row_idx = terms.owners[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (term_ids[1:] != term_ids[:-1]) | (row_idx[1:] != row_idx[:-1])
        self.size = len(rows)
        self._rows = row_idx[is_first]
        self._weights = np.add.reduceat(weights[order], np.flatnonzero(is_first))
        distinct, starts, counts = np.unique(
            term_ids[is_first], return_index=True, return_counts=True
        )
        self.lists = dict(
            zip(
                distinct.tolist(),
                map(slice, starts.tolist(), (starts + counts).tolist()),
                strict=True,
            )
        )
        self.dtype = weights.dtype
        self.largest_norm = math.sqrt(
            np.bincount(self._rows, self._weights.astype(float) ** 2).max(initial=0)
        )

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a term's posting list as ascending row indices and their weights."""
        return self._rows[self.lists[term]], self._weights[self.lists[term]]


def _compute_scores(queries: Postings, corpus: Postings) -> np.ndarray:
    """Compute the inner product of every query with every corpus row."""
    if (
        corpus.dtype == np.int64
        and queries.largest_norm * corpus.largest_norm >= 2.0**63
    ):
        raise OverflowError(
            "these integer weights may give scores beyond 64 bits; pass them as doubles"
        )
    scores = np.zeros((queries.size, corpus.size), corpus.dtype)
    for term in filter(corpus.lists.__contains__, queries.lists):
        (query_idx, query_weights), (row_idx, row_weights) = queries.of(
            term
        ), corpus.of(term)
        term_scores = np.multiply.outer(query_weights, row_weights)
        if term_scores.shape == scores.shape:
            scores += term_scores
        else:
            scores[np.ix_(query_idx, row_idx)] += term_scores
    return scores


def _search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the top `k` rows of one shard for each query in the block."""
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    corpus = Postings(shard)
    results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, corpus.dtype))
    ]
    batch_size = max(1, MAX_SCORES_PER_BATCH // max(1, len(ids)))
    for start in range(0, len(block) if len(ids) else 0, batch_size):
        queries = block.slice(start, batch_size)
        scores = _compute_scores(Postings(queries), corpus)
        is_candidate = (queries["id"].to_numpy()[:, None] != ids) | (not skip_own)
        query_idx, row_idx = np.nonzero(_top_k_mask(scores, is_candidate, k))
        results.append((start + query_idx, ids[row_idx], scores[query_idx, row_idx]))
    query_idx, hits, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "query_id": block["id"].take(query_idx),
            "query_key": block["key"].take(query_idx),
            "id": hits,
            "score": scores,
        }
    )


def _top_k_mask(scores: np.ndarray, is_candidate: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` candidates in each row of `scores`, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return is_candidate
    cutoff = np.partition(np.where(is_candidate, scores, scores.min()), -k, axis=1)[
        :, -k, None
    ]
    is_above = is_candidate & (scores > cutoff)
    is_tied = is_candidate & (scores == cutoff)
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )


def _prepare_vectors(rows: DataFrame, weight_type: str) -> DataFrame:
    """Drop invalid rows, cast the columns, and add a content hash `key` that identifies duplicate rows."""
    is_valid = (
        is_finite(F.col("terms"))
        & is_finite(F.col("weights"))
        & (F.size("terms") == F.size("weights"))
    )
    valid_df = rows.filter(F.col("id").isNotNull() & is_valid).select(
        F.col("id").cast("bigint"),
        F.col("terms").cast("array<bigint>"),
        F.col("weights").cast(f"array<{weight_type}>"),
    )
    return valid_df.withColumn("key", F.xxhash64(*valid_df.columns))


def _count_postings(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
