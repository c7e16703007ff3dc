"""Test the graph analyses against SQL and brute-force Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.graph import communities, components, queries, sql
from paysieve.graph.blocks import BLOCK, EdgeBlocks
from paysieve.graph.edges import add_reverse_edges, undirected_edges
from paysieve.graph.numbering import Graph
from paysieve.sources.tables import STATS, TX
from tests.builders import create_dataframe, payments, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.failures import simulate_executor_loss
from tests.work import counting_rows

SQL_BY_QUERY = {
    queries.payment_graph_edges: sql.PAYMENT_EDGES,
    queries.payment_rings: sql.PAYMENT_RINGS,
    queries.screen_by_acquaintance: sql.ACQUAINTANCE_OF_PARTIES,
}
NOON = datetime(2023, 3, 1, 12)


class ReferenceGraph:
    def __init__(self, data_dir):
        self.payments = run_sql(
            "SELECT from_party_id AS a, to_party_id AS b, tx_dt, denied FROM tx WHERE a <> '' AND b <> '' AND a <> b",
            data_dir,
        )
        self.listed_senders, blacklisted_receivers = (
            {
                row[0]
                for row in run_sql(f"FROM {table.name} WHERE blacklisted", data_dir)
            }
            for table in STATS.values()
        )
        self.listed = self.listed_senders | blacklisted_receivers
        self.neighbours = defaultdict(set)
        for payment in self.payments:
            self.neighbours[payment.a].add(payment.b)
            self.neighbours[payment.b].add(payment.a)
        self.parties = sorted(self.neighbours)
        index = {party: position for position, party in enumerate(self.parties)}
        self.weights = np.zeros((len(index), len(index)))
        for payment in self.payments:
            self.weights[index[payment.a], index[payment.b]] += 1

    def in_order(self, result):
        """Return the rows sorted by party ID, asserting that there is exactly one per party."""
        rows = sorted(result.collect(), key=lambda row: row.party_id)
        assert [row.party_id for row in rows] == self.parties
        return rows


def shortest_path_lengths(source, successors):
    hops, queue = {source: 0}, [source]
    for party in queue:
        for neighbour in successors.get(party, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[party] + 1
                queue.append(neighbour)
    return hops


@pytest.fixture
def graph(data_dir):
    return ReferenceGraph(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_analysis_matches_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), SQL_BY_QUERY[query], data_dir)


def test_connected_components(result_of, graph):
    reachable = {
        party: shortest_path_lengths(party, graph.neighbours).keys()
        for party in graph.parties
    }
    expected = [
        (party, min(group), len(group), len(group & graph.listed))
        for party, group in reachable.items()
    ]
    assert_same_rows(result_of(queries.payment_components).collect(), expected)


def test_strongly_connected_components(result_of, graph):
    successors = defaultdict(set)
    for payment in graph.payments:
        if not payment.denied:
            successors[payment.a].add(payment.b)
    reachable = {
        party: shortest_path_lengths(party, successors).keys()
        for party in graph.parties
    }
    sccs = {
        party: {other for other in reachable[party] if party in reachable[other]}
        for party in graph.parties
    }
    expected = [
        (party, min(scc), len(scc), scc == reachable[party])
        for party, scc in sccs.items()
        if len(scc) > 1
    ]
    assert_same_rows(result_of(queries.payment_circuits).collect(), expected)


def test_blacklist_distance(result_of, graph):
    lengths = {
        source: shortest_path_lengths(source, graph.neighbours)
        for source in graph.listed
    }
    expected = [
        (
            party,
            *min(
                (
                    (hops[party], source)
                    for source, hops in lengths.items()
                    if party in hops
                ),
                default=[None] * 2,
            ),
        )
        for party in graph.parties
    ]
    assert_same_rows(result_of(queries.blacklist_distance).collect(), expected)


def test_onward_payments(result_of, graph):
    arrivals = {}
    for time, sender, receiver in sorted(
        (p.tx_dt, p.a, p.b) for p in graph.payments if p.tx_dt and not p.denied
    ):
        is_tainted = sender in graph.listed_senders or (
            sender in arrivals and arrivals[sender][0] < time
        )
        if is_tainted and receiver not in graph.listed_senders:
            arrivals.setdefault(receiver, (time, sender))
    expected = [(party, *arrival) for party, arrival in arrivals.items()]
    assert_same_rows(result_of(queries.trace_onward_payments).collect(), expected)


def test_pagerank(result_of, graph):
    num_nodes = len(graph.parties)
    transitions = np.where(graph.weights.any(axis=1, keepdims=True), graph.weights, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    scores = [row.score for row in graph.in_order(result_of(queries.payment_rank))]
    assert scores == pytest.approx(expected, rel=0.01)
    assert sum(scores) == pytest.approx(1)


def test_blacklist_exposure(result_of, graph):
    shares = graph.weights + graph.weights.T
    shares /= shares.sum(axis=1, keepdims=True)
    listed = np.array([party in graph.listed for party in graph.parties])
    expected = np.linalg.solve(
        np.eye(len(listed)) - 0.5 * shares * ~listed[:, None], listed.astype(float)
    )
    rows = graph.in_order(result_of(queries.blacklist_exposure))
    assert [row.blacklisted for row in rows] == listed.tolist()
    assert [row.direct_share for row in rows] == pytest.approx(shares @ listed)
    assert [row.exposure for row in rows] == pytest.approx(expected, abs=1e-4)
    connected = set().union(
        *(shortest_path_lengths(source, graph.neighbours) for source in graph.listed)
    )
    assert {row.exposure for row in rows if row.party_id not in connected} == {0}


def test_community_modularity_and_ranking(result_of, graph, data_dir, sample_dir):
    rows = graph.in_order(result_of(queries.payment_communities))
    labels = np.array([row.community_id for row in rows])
    shares = (graph.weights + graph.weights.T) / (2 * graph.weights.sum())
    modularity = (shares - np.outer(shares.sum(axis=0), shares.sum(axis=0)))[
        labels[:, None] == labels
    ].sum()
    # Most parties in the edge-case dataset pay one another at random, so it has little community structure.
    assert modularity > (0.6 if data_dir == sample_dir else 0)
    membership = labels[:, None] == np.unique(labels)
    merge_gains = (
        2
        * membership.T
        @ (shares - np.outer(shares.sum(axis=0), shares.sum(axis=0)))
        @ membership
    )
    assert np.triu(merge_gains, 1).max() < communities.TOLERANCE

    members = defaultdict(set)
    for row in rows:
        members[row.community_id].add(row.party_id)
    summaries = [
        (min(group), len(group), len(group & graph.listed))
        for group in members.values()
    ]
    summaries.sort(key=lambda entry: (-entry[2] / entry[1], -entry[1], entry[0]))
    expected = [
        (*entry, entry[2] / entry[1], rank) for rank, entry in enumerate(summaries, 1)
    ]
    assert_same_rows({row[1:] for row in rows}, expected)


@pytest.mark.usefixtures("large_plans")
def test_communities_recover_cliques_that_share_a_hub(spark, tmp_path):
    cliques = [[f"{prefix}{member}" for member in range(6)] for prefix in "abcd"]
    rows = [
        row
        for clique in cliques
        for pair in combinations(clique, 2)
        for row in payments(*pair, NOON, 2)
    ]
    rows += [
        row
        for clique in cliques
        for member in clique
        for row in payments(member, "hub", NOON, 2)
    ]
    data_dir = write_tables(tmp_path, {TX: rows, STATS["from"]: [], STATS["to"]: []})
    labels = {
        row.party_id: row.community_id
        for row in queries.payment_communities(spark, data_dir).collect()
    }
    assert [{labels[member] for member in clique} for clique in cliques] == [
        {clique[0]} for clique in cliques
    ]


@pytest.mark.usefixtures("large_plans")
def test_louvain_sweep_does_not_shuffle_edges(spark):
    pairs = spark.range(600 * 600).selectExpr(
        "id DIV 600 AS src", "id % 600 AS dst", "1L AS weight"
    )
    edges = pairs.filter("src < dst")
    with counting_rows(spark) as row_counts:
        communities.louvain_communities(edges, tolerance=math.inf)
    # Each edge direction is shuffled twice before the first sweep: to join the weighted degree, then to repartition.
    assert row_counts["shuffled"] < 5 * edges.count()


@pytest.mark.usefixtures("large_plans")
def test_edge_blocks_send_along_every_edge_and_split_hub_across_partitions(spark):
    wheel_edges = spark.range(1, 2000).selectExpr(
        "id AS src", "explode(array(0, id + 1)) AS dst"
    )
    edges = add_reverse_edges(wheel_edges).drop("forward")
    state = spark.range(2001).selectExpr("id AS node", "-id AS value")
    with EdgeBlocks(
        edges, edges.groupBy("dst").count().toDF("node", "degree")
    ) as blocks:
        sent = [
            row
            for part in blocks.send(state)
            for row in part.withColumn("task", F.spark_partition_id()).collect()
        ]
    assert_same_rows(
        [(row.src, row.dst, row.value) for row in sent],
        [(*edge, -edge.src) for edge in edges.collect()],
    )
    assert len({(row.dst, row[BLOCK]) for row in sent}) == 2001
    assert (
        len({row.task for row in sent if row.dst == 0})
        == spark.sparkContext.defaultParallelism
    )


def test_long_chain_is_one_component(spark):
    rows = [
        row
        for a, b in pairwise(range(1000))
        for row in payments(f"{a:04d}", f"{b:04d}", NOON)
    ]
    labels = components.connected_components(
        Graph.of(undirected_edges(create_dataframe(spark, TX, rows))).edges
    ).collect()
    assert list(Counter(row.group for row in labels).values()) == [1000]


def test_long_chain_traversal_survives_large_frontier_and_executor_loss(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    chain = ["hub", *(f"link{step:02d}" for step in range(1, 14))]
    rows = [
        row for number in range(5000) for row in payments("hub", f"shop{number}", NOON)
    ]
    for step, pair in enumerate(pairwise([*chain, "link12"])):
        rows += payments(*pair, NOON + timedelta(hours=step))
    data_dir = write_tables(
        tmp_path,
        {TX: rows, STATS["from"]: [("hub", 1, 1, 3.0, 30, True)], STATS["to"]: []},
    )

    def collect_chain_rows(query):
        with simulate_executor_loss(spark):
            return sorted(
                query(spark, data_dir).filter("party_id LIKE 'link%'").collect()
            )

    assert collect_chain_rows(queries.blacklist_distance) == [
        (party, hops, "hub") for hops, party in enumerate(chain) if hops
    ]
    expected_arrivals = [
        (dst, NOON + timedelta(hours=step), src)
        for step, (src, dst) in enumerate(pairwise(chain))
    ]
    assert collect_chain_rows(queries.trace_onward_payments) == expected_arrivals
    assert collect_chain_rows(queries.payment_circuits) == [
        (party, "link12", 2, True) for party in chain[12:]
    ]


def test_rings_among_few_parties_with_tied_timestamps(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        sender, receiver = rng.choices("abcdef", weights=[20, 10, 5, 3, 2, 1], k=2)
        rows += payments(
            sender, receiver, NOON + timedelta(hours=4 * rng.randrange(60))
        )
    data_dir = write_tables(tmp_path, {TX: rows})
    assert_matches_sql(
        queries.payment_rings(spark, data_dir), sql.PAYMENT_RINGS, data_dir
    )
