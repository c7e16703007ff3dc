"""Detection of payment rings: three-party payment cycles that complete within a day.

To avoid a self-join of payments, triangles are first enumerated on the aggregated edges. As-of joins then trace each
triangle through time from its edge with the fewest payments, and cycle starts are counted from ranks. The cost of a
high-volume edge therefore doesn't multiply with the number of triangles it belongs to.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.bits import bit_mask
from paysieve.functions.times import DAY, timestamp_literal, time_bucket_index
from paysieve.graph.edges import ENDPOINT_COLUMNS, transfers
from paysieve.graph.numbering import Graph
from paysieve.plans.joins import fan_out_join, skew_join, skew_join_all
from paysieve.plans.ordered import as_of_join, with_row_number
from paysieve.plans.scratch import Scratch, materialize

TRIPLE = ["a", "b", "c"]

# Timestamps are converted to integer ticks so that they can be negated for forward as-of joins.
_TICK = timedelta.resolution
_BEFORE, _AFTER = 1, -1


def payment_rings(tx: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Find each ordered triple in which A pays B, then B pays C, then C pays A, all `within` the given time window.

    `starts` counts the distinct times at which such a cycle begins, and `first_start` is the earliest.
    """
    window_ticks = within // _TICK
    graph = Graph.of(
        transfers(tx).select(
            *ENDPOINT_COLUMNS, time_bucket_index("tx_dt", _TICK).alias("tick")
        )
    )
    with Scratch(tx.sparkSession) as scratch:
        triangles = scratch.keep(
            _find_candidate_triangles(graph, window_ticks, scratch)
        )
        ranked_transfers = _RankedTransfers(graph.edges, triangles, scratch)
        middle_payments = _middle_payments(triangles, ranked_transfers, window_ticks)
        rings = materialize(
            _count_starts(
                scratch.keep(
                    _start_ranges(middle_payments, ranked_transfers, window_ticks)
                )
            )
        )
    for vertex in TRIPLE:
        rings = graph.identify(rings, vertex, f"party_{vertex}")
    return rings


def _find_candidate_triangles(
    graph: Graph, window_ticks: int, scratch: Scratch
) -> DataFrame:
    """Find triangles whose edges may all be active within one window, with their `corners` and `weights` in order.

    Each triangle is found once, from the edge opposite its highest-degree node. A node's adjacency list holds only its
    higher-degree neighbours, which bounds its length by the square root of the sum of all degrees, regardless of hub
    size (Schank and Wagner, 2005).

    A cycle falls within two consecutive window-sized time buckets. Each edge has a 64-bit mask, `calendar`, that marks
    the bucket pairs in which it was active, modulo 64. A triangle whose masks share no bit has no cycle and is pruned.
    """
    bucket = F.call_function("div", F.col("tick"), F.lit(window_ticks))
    activity_mask = F.bit_or(bit_mask(bucket).bitwiseOR(bit_mask(bucket + 1)))
    edge_stats = F.struct(
        F.count("*").alias("weight"), activity_mask.alias("calendar")
    ).alias("use")
    edges = scratch.keep(
        graph.by_degree(
            scratch.keep(graph.edges.groupBy(*ENDPOINT_COLUMNS).agg(edge_stats))
        )
    )
    is_outgoing = F.col("src") == F.col("minor")
    neighbour = F.struct("major", "use")
    adjacency_lists = edges.groupBy("minor").agg(
        F.map_from_entries(F.collect_list(F.when(is_outgoing, neighbour))).alias(
            "pays"
        ),
        F.map_from_entries(F.collect_list(F.when(~is_outgoing, neighbour))).alias(
            "paid_by"
        ),
    )
    edges_with_neighbours = skew_join_all(
        edges.drop("minor", "major"),
        (adjacency_lists.selectExpr("minor AS dst", "pays"), ["dst"]),
        (adjacency_lists.selectExpr("minor AS src", "paid_by"), ["src"]),
    )

    def build_triangle(apex: Column, second_edge: Column, third_edge: Column) -> Column:
        overlap_mask = (
            F.col("use.calendar")
            .bitwiseAND(second_edge["calendar"])
            .bitwiseAND(third_edge["calendar"])
        )
        weights = F.array("use.weight", second_edge["weight"], third_edge["weight"])
        return F.when(
            overlap_mask != 0,
            F.struct(
                F.array(*ENDPOINT_COLUMNS, apex).alias("corners"),
                weights.alias("weights"),
            ),
        )

    return edges_with_neighbours.select(
        F.inline(
            F.array_compact(
                F.map_values(F.map_zip_with("pays", "paid_by", build_triangle))
            )
        )
    )


def _triangle_vertex(index: Column) -> Column:
    return F.col("corners")[index % 3]


def _triangle_edge(index: Column) -> tuple[Column, Column]:
    return _triangle_vertex(index).alias("src"), _triangle_vertex(index + 1).alias(
        "dst"
    )


def _explode_rotations(triangles: DataFrame) -> DataFrame:
    """Explode each triangle into its three rotations, with the index of the starting vertex as `first`."""
    return triangles.withColumn("first", F.explode(F.lit([0, 1, 2])))


class _RankedTransfers:
    """Transfers on triangle edges, each with its chronological `rank` within its edge."""

    def __init__(
        self, all_transfers: DataFrame, triangles: DataFrame, scratch: Scratch
    ):
        triangle_edges = scratch.keep(
            _explode_rotations(triangles)
            .select(*_triangle_edge(F.col("first")))
            .distinct()
        )
        triangle_transfers = scratch.keep(
            skew_join(all_transfers, triangle_edges, ENDPOINT_COLUMNS, "left_semi")
        )
        self.rows = scratch.keep(
            with_row_number(triangle_transfers, ENDPOINT_COLUMNS, ["tick"], "rank")
        )
        self._scratch = scratch

    def nearest(
        self, df: DataFrame, src_col: str, dst_col: str, direction: Column, tick: Column
    ) -> DataFrame:
        """Add `move`: the nearest transfer from `src_col` to `dst_col` strictly before or after `tick`, per `direction`."""
        df = self._scratch.keep(
            df.withColumns(
                {"src": F.col(src_col), "dst": F.col(dst_col), "way": direction}
            )
        )
        candidates = skew_join(
            self.rows,
            df.select(*ENDPOINT_COLUMNS, "way").distinct(),
            ENDPOINT_COLUMNS,
            "inner",
        )
        events = candidates.select(
            *ENDPOINT_COLUMNS,
            "way",
            (F.col("way") * F.col("tick")).alias("order"),
            "tick",
            "rank",
        )
        return as_of_join(
            df,
            events,
            [*ENDPOINT_COLUMNS, "way"],
            F.col("way") * tick,
            "move",
            inclusive=False,
        )


def _middle_payments(
    triangles: DataFrame, ranked_transfers: _RankedTransfers, window_ticks: int
) -> DataFrame:
    """Select enough B-to-C payments to cover every cycle of each triple, returning their ticks as `middle`.

    Payments on the triangle's lowest-weight edge serve as anchors. A cycle remains valid if its middle payment is
    replaced with the one nearest to its anchor.
    """
    first = F.col("first")
    leg = F.col("leg")
    tick = F.col("tick")
    min_weight_index = (F.array_position("weights", F.array_min("weights")) - 1).cast(
        "int"
    )
    triples = _explode_rotations(triangles).select(
        *(
            _triangle_vertex(first + offset).alias(name)
            for offset, name in enumerate(TRIPLE)
        ),
        *_triangle_edge(min_weight_index),
        F.pmod(min_weight_index - first, F.lit(3)).alias("leg"),
    )
    anchors = fan_out_join(ranked_transfers.rows, triples, ENDPOINT_COLUMNS).select(
        *TRIPLE, "leg", "tick"
    )
    # An anchor on the middle leg matches itself by searching backward from the next tick.
    direction = F.when(leg == 0, _AFTER).otherwise(_BEFORE)
    nearest = ranked_transfers.nearest(
        anchors, "b", "c", direction, F.when(leg == 1, tick + 1).otherwise(tick)
    )
    return nearest.filter(F.abs(F.col("move.tick") - tick) < window_ticks).select(
        *TRIPLE, F.col("move.tick").alias("middle")
    )


def _start_ranges(
    middle_payments: DataFrame, ranked_transfers: _RankedTransfers, window_ticks: int
) -> DataFrame:
    """For each middle payment, compute the rank range of the A-to-B payments that start a cycle through it."""
    middle = F.col("middle")
    earliest = F.col("earliest")
    matched_tick = F.col("move.tick")
    matched_rank = F.col("move.rank")
    start_windows = ranked_transfers.nearest(
        middle_payments, "c", "a", F.lit(_AFTER), middle
    ).select(*TRIPLE, middle, (matched_tick - window_ticks).alias("earliest"))
    bounds = start_windows.filter(earliest < middle).withColumn(
        "bound", F.explode(F.lit([_AFTER, _BEFORE]))
    )
    is_lower_bound = F.col("bound") == _AFTER
    return (
        ranked_transfers.nearest(
            bounds,
            "a",
            "b",
            F.col("bound"),
            F.when(is_lower_bound, earliest - 1).otherwise(middle),
        )
        .groupBy(*TRIPLE, middle)
        .agg(
            F.min(F.when(is_lower_bound, matched_tick)).alias("first_tick"),
            F.min(F.when(is_lower_bound, matched_rank)).alias("first_rank"),
            F.max(F.when(~is_lower_bound, matched_rank)).alias("last_rank"),
        )
        .filter(F.col("first_rank") <= F.col("last_rank"))
    )


def _count_starts(ranges: DataFrame) -> DataFrame:
    """Count the distinct ranks in each triple's ranges. Bounds increase with `middle`, so only the previous range matters."""
    upper_bounds = ranges.select(*TRIPLE, "middle", "last_rank")
    with_previous = as_of_join(
        ranges, upper_bounds, TRIPLE, F.col("middle"), "previous", inclusive=False
    )
    new_starts = F.col("last_rank") - F.greatest(
        F.col("first_rank") - 1, "previous.last_rank"
    )
    first_start = timestamp_literal(datetime.min) + F.min("first_tick") * F.lit(_TICK)
    return with_previous.groupBy(*TRIPLE).agg(
        first_start.alias("first_start"), F.sum(new_starts).alias("starts")
    )
