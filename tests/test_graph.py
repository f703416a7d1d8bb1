"""Friend-graph algorithms on a small hand-made graph with every awkward case."""

import pytest
from pyspark.sql import functions as F

from starling.operators import graph
from starling.sources.schemas import MEMBERS

# Made-up members for the test: an unknown friend, a repeated entry, a self-loop,
# a one-way edge and the 'None' sentinel.
PEOPLE = [
    ("u1", "Ada", 10, "u2, u3"),
    ("u2", "Bo", 50, "u1, u3, ghost"),
    ("u3", "Cy", 50, "u1, u4, u4"),
    ("u4", "Di", 0, "u4, u5"),
    ("u5", "Em", 99, "None"),
    ("u6", "Flo", 3, "u1"),
]


@pytest.fixture(scope="module")
def small(spark):
    rows = [(u, n, None, None, f, None, None, None, fans, None, None, None, None) for u, n, fans, f in PEOPLE]
    members = spark.createDataFrame(rows, MEMBERS)
    vertices, edges = graph.friend_graph(members)
    return vertices.persist(), edges.persist()


def test_edges(small):
    _, edges = small
    got = sorted((r.src, r.dst, r.dst_fans) for r in edges.collect())
    assert len(got) == 10
    assert ("u3", "u4", 0) in got and got.count(("u3", "u4", 0)) == 2
    assert ("u4", "u4", 0) in got
    assert all(d != "ghost" for _, d, _ in got)


def test_top_fans_and_degrees(small):
    vertices, edges = small
    assert [r.user_id for r in graph.top_fans(vertices, 10).orderBy("rank").collect()] == \
        ["u5", "u2", "u3", "u1", "u6", "u4"]
    degrees = {r.user_id: r.out_degree for r in graph.out_degrees(edges).collect()}
    assert degrees == {"u1": 2, "u2": 2, "u3": 3, "u4": 2, "u6": 1}
    assert sum(degrees.values()) == edges.count()


@pytest.mark.parametrize("tol,expected", [
    (0.1, {"u1": 1.207608, "u2": 0.900493, "u3": 1.083845, "u4": 1.414452, "u5": 0.962184, "u6": 0.431417}),
    (0.001, {"u1": 1.191850, "u2": 0.795199, "u3": 1.131953, "u4": 1.616394, "u5": 0.975582, "u6": 0.289022}),
])
def test_pagerank(small, tol, expected):
    vertices, edges = small
    got = {r.user_id: r.pagerank for r in graph.pagerank(vertices, edges, tol=tol).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6, k
    assert abs(sum(got.values()) - len(got)) < 1e-9


def test_pagerank_ends_within_its_own_limit(spark):
    vertices = spark.createDataFrame([(x,) for x in "ab"], "user_id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    for reset, tol in ((0.3, 1e-4), (1.0, 0.1), (0.5, 0.5)):
        assert {r.pagerank for r in graph.pagerank(vertices, edges, tol=tol, reset=reset).collect()} == {1.0}


def test_pagerank_round_cap(small):
    vertices, edges = small
    with pytest.raises(graph.NotConvergedError):
        graph.pagerank(vertices, edges, tol=1e-12, max_rounds=2)


def test_triangles(small):
    vertices, edges = small
    got = {r.user_id: r.triangles for r in graph.triangle_counts(vertices, edges).collect()}
    assert got == {"u1": 1, "u2": 1, "u3": 1, "u4": 0, "u5": 0, "u6": 0}


def test_components(small):
    vertices, edges = small
    comps = graph.strongly_connected_components(vertices, edges)
    got = {r.user_id: r.component for r in comps.collect()}
    assert got == {"u1": "u1", "u2": "u1", "u3": "u1", "u4": "u4", "u5": "u5", "u6": "u6"}
    sizes = {r.component: r.size for r in graph.component_sizes(comps).collect()}
    assert sizes == {"u1": 3, "u4": 1, "u5": 1, "u6": 1}


def test_components_round_cap(small):
    vertices, edges = small
    with pytest.raises(graph.NotConvergedError):
        graph.strongly_connected_components(vertices, edges, max_rounds=1)


def test_friend_pairs(small):
    _, edges = small
    got = {(r.user_a, r.user_b): r.mutual for r in graph.friend_pairs(edges).collect()}
    assert got == {("u1", "u2"): True, ("u1", "u3"): True, ("u2", "u3"): False,
                   ("u3", "u4"): False, ("u4", "u5"): False, ("u1", "u6"): False}


def test_long_cycle_components(spark):
    # Made-up ring of 30 members plus a tail: one component of 30, tail vertices alone.
    ring = [(f"r{i:02d}", f"r{(i + 1) % 30:02d}") for i in range(30)] + [("t1", "r00"), ("r05", "t2")]
    ids = sorted({a for a, _ in ring} | {b for _, b in ring})
    vertices = spark.createDataFrame([(i, None, 0) for i in ids], "user_id string, name string, fans long")
    edges = spark.createDataFrame([(a, b, 0) for a, b in ring], "src string, dst string, dst_fans long")
    got = {r.user_id: r.component for r in graph.strongly_connected_components(vertices, edges).collect()}
    assert all(got[f"r{i:02d}"] == "r00" for i in range(30))
    assert got["t1"] == "t1" and got["t2"] == "t2"
    assert graph.component_sizes(spark.createDataFrame(list(got.items()), "user_id string, component string")) \
        .where(F.col("component") == "r00").first().size == 30


def test_user_lookup_ids_are_unique_and_stable(spark, odd):
    from starling.plans import social

    first = {(r.user_id, r.name, r.fans): r.lookup_id for r in social.user_lookup(spark, odd).collect()}
    again = {(r.user_id, r.name, r.fans): r.lookup_id
             for r in social.user_lookup(spark, odd).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
    members = spark.read.parquet(f"{odd}/members.parquet").where("user_id IS NOT NULL")
    assert len(first) == members.select("user_id", "name", "fans").distinct().count()


def test_components_of_long_paths_and_cycles(spark):
    names = [f"v{i:02d}" for i in range(40)]
    path = [(names[i], names[i + 1]) for i in range(24)]
    ring = [(names[25 + i], names[25 + (i + 1) % 12]) for i in range(12)]
    edges = spark.createDataFrame([*path, *ring, ("v24", "v30"), ("v30", "v37"), ("v05", "v05")], "src string, dst string")
    vertices = spark.createDataFrame([(n,) for n in names], "user_id string")
    found = dict(graph.strongly_connected_components(vertices, edges).collect())
    assert found == {n: "v25" if "v25" <= n <= "v36" else n for n in names}


def test_graph_jobs_work_on_numbers_in_the_order_of_ids(spark):
    vertices = spark.createDataFrame([(u,) for u in ("b", "_", "Z", "é", "a")], "user_id string")
    edges = spark.createDataFrame([("a", "Z"), ("a", "Z"), ("é", "_"), ("b", "b")], "src string, dst string")
    names, links = graph.numbered(vertices, edges)
    ids = {r.user_id: r.id for r in names.collect()}
    assert sorted(ids, key=ids.get) == ["Z", "_", "a", "b", "é"]
    assert dict(links.dtypes) == {"src": "bigint", "dst": "bigint"}
    assert sorted(map(tuple, links.collect())) == sorted((ids[a], ids[b]) for a, b in (("a", "Z"), ("a", "Z"), ("é", "_"), ("b", "b")))
