import random

from domicile.operators import graph
from domicile.operators.graph import connected_groups, nearest_sources
from tests.support import to_multiset, make_df

MEMBERSHIP_SCHEMA = "node int, hub string"


def make_chain(nodes):
    return [(node, f"{a}-{b}") for a, b in zip(nodes, nodes[1:]) for node in (a, b)]


def test_finds_long_chain_and_high_degree_hub_components_across_tasks(
    skewed_spark, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 300)
    session = skewed_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    session.conf.set("spark.domicile.minSliceRows", 5)
    path = random.Random(3).sample(range(600), 600)
    hub_members = range(1000, 1300)
    memberships = (
        make_chain(path) + [(node, "agent") for node in hub_members] + [(2000, "alone")]
    )
    expected = [(node, 0, 600) for node in path] + [
        (node, 1000, 300) for node in hub_members
    ]
    assert to_multiset(
        connected_groups(make_df(session, MEMBERSHIP_SCHEMA, memberships))
    ) == to_multiset(expected)


def test_isolated_nodes_produce_no_groups(spark):
    assert connected_groups(
        make_df(spark, MEMBERSHIP_SCHEMA, [(1, "a"), (2, "b")])
    ).isEmpty()


def test_selects_nearest_source_and_breaks_ties_by_smallest_id(skewed_spark):
    hub_members = range(100, 140)
    memberships = (
        make_chain([9, 5, 6, 7, 1])
        + make_chain([20, 21])
        + [(n, "agent") for n in (6, *hub_members)]
    )
    sources = make_df(skewed_spark, "node int", [(1,), (9,), (50,)])
    result = nearest_sources(
        make_df(skewed_spark, MEMBERSHIP_SCHEMA, memberships), sources
    )
    expected_chain = [
        (1, 0, 1),
        (9, 0, 9),
        (50, 0, 50),
        (5, 1, 9),
        (7, 1, 1),
        (6, 2, 1),
    ]
    assert to_multiset(result) == to_multiset(
        expected_chain + [(node, 3, 1) for node in hub_members]
    )


def test_nearest_sources_handles_high_degree_hub_and_chain_with_sources_at_both_ends(
    serial_spark,
):
    spark = serial_spark
    hub_members = range(2000, 2800)
    memberships = make_chain(range(301)) + make_chain(range(1000, 1004))
    memberships += [(node, "agent") for node in (1003, *hub_members)]
    sources = make_df(spark, "node int", [(0,), (300,), (1000,)])
    expected = [
        (node, min(node, 300 - node), 0 if node <= 150 else 300) for node in range(301)
    ]
    expected += [
        (node, min(node - 1000, 4), 1000) for node in (*range(1000, 1004), *hub_members)
    ]
    assert to_multiset(
        nearest_sources(make_df(spark, MEMBERSHIP_SCHEMA, memberships), sources)
    ) == to_multiset(expected)


def test_local_component_roots_are_independent_of_edge_order(spark, monkeypatch):
    """Roots must be deterministic: executor loss mixes original and recomputed output in a pass."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 7)

    def find_roots(edges):
        return to_multiset(
            graph._find_local_components(
                make_df(session, "a long, b long", edges), seed=0
            )
        )

    star_edges = [(n % 3, 10 + n) for n in range(60)]
    assert find_roots(star_edges) == find_roots(star_edges[::-1])
