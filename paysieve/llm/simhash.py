"""SimHash near-duplicate detection (Charikar, 2002): match documents by the Hamming distance of 64-bit fingerprints.

Distinct fingerprints are grouped into tiles of equal popcount. Tiles are compared all-pairs using XOR and popcount,
unless their popcounts differ by more than the radius, in which case no pair can match.

That pruning alone is still quadratic, so a large corpus is first partitioned into cells. The bits are split into more
than `radius` blocks, so matching fingerprints agree on all but at most `radius` of them. Each such combination of
blocks is a blocking key that assigns a fingerprint to a cell. Matches share at least one cell, so none are missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysieve.graph.components import connected_components
from paysieve.llm.columns import PassthroughColumns, named, row_digest
from paysieve.llm.ragged import Ragged
from paysieve.llm.tasks import Columns, map_batches, with_text_results
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import Scratch, materialize

HASH_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle and the maximum Hamming distance (`radius`) between matching fingerprints.

    `cell_size` and `tile_size` are target fingerprint counts. They affect performance only, never the result.
    """

    shingle_words: int = 3
    radius: int = 2
    cell_size: int = 8192
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "a shingle needs a word, and the radius must be between 0 and 63"
            )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, config: SimHash = SimHash(), *, text: str = "text"
) -> DataFrame:
    """Add a signed 64-bit `fingerprint` column. Null, empty or blank texts get 0."""

    def fingerprint_chunk(texts: Ragged) -> Columns:
        return [
            [
                fingerprint(texts.at(row).tobytes(), config.shingle_words)
                for row in range(texts.size)
            ]
        ]

    return with_text_results(docs, text, fingerprint_chunk, "fingerprint bigint")


def near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts with no words share fingerprint 0 and match like any others. Rows with a null id are assigned a component and
    can connect other rows; a component with only null ids has a null `component_id`. Other columns are ignored.
    """
    hashed_df = with_fingerprints(
        docs.select(named(id_column).alias("id"), named(text).alias("text")), config
    )
    ids_df = materialize(hashed_df.select("id", "fingerprint"))
    clustered_df = _cluster_fingerprints(
        ids_df.groupBy("fingerprint").agg(F.min("id").alias("id")), config
    )
    min_ids_df = materialize(
        clustered_df.groupBy("group").agg(F.min("id").alias("component_id"))
    )
    components_df = skew_join(clustered_df, min_ids_df, ["group"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(ids_df, components_df, ["fingerprint"]).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per connected component, keeping the row with the smallest id.

    Null ids sort last, and ties between different rows are broken by a content hash. All texts with no words belong to
    the same component.
    """
    passthrough = PassthroughColumns(docs)
    digest = row_digest(docs).alias("digest")
    sort_key = F.struct(
        named(id_column).isNull().alias("lacks_id"),
        named(id_column).alias("id"),
        digest,
    )
    hashed_df = with_fingerprints(
        docs.select(sort_key.alias("claim"), named(text).alias("text")), config
    )
    clustered_df = _cluster_fingerprints(
        hashed_df.groupBy("fingerprint").agg(F.min("claim").alias("claim")), config
    )
    canonical_df = clustered_df.groupBy("group").agg(
        F.min("claim")["digest"].alias("digest")
    )
    # Exact duplicates are combined map-side before the shuffle, and the join reuses that shuffle's partitioning.
    distinct_df = docs.select(*passthrough.packed, digest).dropDuplicates(["digest"])
    return distinct_df.join(canonical_df, "digest", "left_semi").select(
        *passthrough.unpacked
    )


def tile_pairs(
    fingerprints_df: DataFrame, config: SimHash, scratch: Scratch
) -> DataFrame:
    """Return the candidate tile pairs, `left` and `right`. Skewed cells are split into more tiles and thus tasks."""
    n_cells = max(1, math.ceil(fingerprints_df.count() / config.cell_size))
    keys = (
        F.col("fingerprint").bitwiseAND(mask)
        for mask in _blocking_masks(n_cells, config.radius)
    )
    cell_ids = F.array(
        *(
            i * n_cells + F.pmod(F.xxhash64(key), F.lit(n_cells))
            for i, key in enumerate(keys)
        )
    )
    popcount = F.bit_count("fingerprint").alias("ones")
    cells_df = fingerprints_df.select(
        "fingerprint", popcount, F.explode(cell_ids).alias("cell")
    )

    n_parts = F.ceil(F.max("count") / config.tile_size).alias("parts")
    skewed_df = (
        cells_df.groupBy("cell", "ones")
        .count()
        .groupBy("cell")
        .agg(n_parts)
        .filter(F.col("parts") > 1)
    )
    tiles_df = scratch.keep(
        skew_join(cells_df, scratch.keep(skewed_df), ["cell"])
        .fillna({"parts": 1})
        .groupBy(
            "cell",
            "ones",
            "parts",
            F.pmod(F.hash("fingerprint"), "parts").alias("part"),
        )
        .agg(F.collect_list("fingerprint").alias("tile"))
    )

    replicated_df = tiles_df.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    right_df = replicated_df.selectExpr(
        "cell", "ones", "other_part AS left_part", "part AS right_part", "tile AS right"
    )
    left_df = (
        replicated_df.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.lit(config.radius)))
        )
        .filter("gap > 0 OR part <= other_part")
        .selectExpr(
            "cell",
            "ones + gap AS ones",
            "part AS left_part",
            "other_part AS right_part",
            "tile AS left",
        )
    )
    return left_df.join(
        right_df.hint("merge"), ["cell", "ones", "left_part", "right_part"]
    ).select("left", "right")


def _cluster_fingerprints(distinct_df: DataFrame, config: SimHash) -> DataFrame:
    """Add a `group` column identifying the connected component of each distinct `fingerprint`."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            left, right = Ragged.of_lists(batch["left"]), Ragged.of_lists(
                batch["right"]
            )
            edges = [
                _find_links(left.at(row), right.at(row), config.radius)
                for row in range(left.size)
            ]
            yield list(_spanning_stars(np.concatenate(edges, axis=1)))

    with Scratch(distinct_df.sparkSession) as scratch:
        distinct_df = scratch.keep(distinct_df)
        edges_df = map_batches(
            tile_pairs(distinct_df, config, scratch),
            compare_tiles,
            "src bigint, dst bigint",
        )
        components_df = connected_components(
            scratch.keep(edges_df.distinct())
        ).withColumnRenamed("node", "fingerprint")
        joined_df = distinct_df.join(components_df, "fingerprint", "left")
        return materialize(
            joined_df.withColumn("group", F.coalesce("group", "fingerprint"))
        )


def _blocking_masks(n_cells: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Uses the fewest masks that keep enough bits to distribute fingerprints evenly across cells. Falls back to a single
    zero mask (an all-pairs comparison) when that is cheaper.
    """
    min_bits = math.log2(n_cells) + 8
    n_blocks = next(
        (
            count
            for count in range(radius + 1, 64)
            if (count - radius) * (64 // count) >= min_bits
        ),
        64,
    )
    if math.comb(n_blocks, radius) >= n_cells:
        return [0]
    block_subsets = combinations(range(n_blocks), n_blocks - radius)
    masks = [
        sum(1 << bit for bit in range(64) if bit % n_blocks in subset)
        for subset in block_subsets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Find fingerprint pairs within `radius` across two tiles and return a (2, n) array of edges spanning them."""
    matches = []
    step = max(1, PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), step):
        differences = left[start : start + step, None] ^ right
        rows, columns = np.divmod(
            np.flatnonzero(np.bitwise_count(differences.view(np.uint64)) <= radius),
            len(right),
        )
        matches.append((left[start + rows], right[columns]))
    edges = np.concatenate(matches, axis=1)
    return _spanning_stars(edges[:, edges[0] != edges[1]])


def _spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with an edge from every other fingerprint to the smallest one."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
