"""Friend-graph jobs over the members table, and the social report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.keys import below_fraction
from starling.operators import graph, indexing
from starling.operators.report import social_report_lines as render_social_lines
from starling.plans.common import save_table, tables
from starling.session import new_output_dir
from starling.sources.files import read_text_lines, write_text_lines


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    (members,) = tables(spark, tables_dir, "members")
    vertices, edges = graph.friend_graph(members)
    return vertices.persist(), edges.persist()


# Vertices (best profile per user) and resolved edges, in DuckDB.
_GRAPH_CTE = """
v AS (SELECT user_id, name, coalesce(fans, 0) AS fans, friends FROM (
        SELECT *, row_number() OVER (
          PARTITION BY user_id
          ORDER BY coalesce(fans, 0) DESC, name ASC NULLS LAST, review_count DESC NULLS LAST,
                   friends ASC NULLS LAST, member_since ASC NULLS LAST, elite ASC NULLS LAST) AS rn
        FROM members WHERE user_id IS NOT NULL) WHERE rn = 1),
e AS (SELECT a.src, a.dst, b.fans AS dst_fans
      FROM (SELECT user_id AS src, unnest(string_split(friends, ', ')) AS dst FROM v
            WHERE friends IS NOT NULL AND friends NOT IN ('', 'None')) a
      JOIN v b ON a.dst = b.user_id)"""


def friend_edges(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Resolved directed friend edges with the friend's fans; vertices and edges saved as tables."""
    vertices, edges = _graph(spark, tables_dir)
    root = output or new_output_dir(spark, "friend-graph")
    save_table(vertices, spark, "vertices", f"{root}/vertices")
    return save_table(edges, spark, "edges", f"{root}/edges")


FRIEND_EDGES_SQL = f"""
WITH {_GRAPH_CTE}
SELECT src, dst, dst_fans FROM e
"""


def top_fans(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` members with the most fans."""
    vertices, _ = _graph(spark, tables_dir)
    return graph.top_fans(vertices, k)


TOP_FANS_SQL = f"""
WITH {_GRAPH_CTE}
SELECT CAST(row_number() OVER (ORDER BY fans DESC, user_id) AS INTEGER) AS rank, user_id, name, fans
FROM v ORDER BY fans DESC, user_id LIMIT 10
"""


def most_friends(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` members with the most resolved outgoing edges."""
    vertices, edges = _graph(spark, tables_dir)
    return graph.most_friends(vertices, edges, k)


MOST_FRIENDS_SQL = f"""
WITH {_GRAPH_CTE},
d AS (SELECT src AS user_id, count(*) AS out_degree FROM e GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, user_id) AS INTEGER) AS rank,
       user_id, v.name, out_degree
FROM d JOIN v USING (user_id) ORDER BY out_degree DESC, user_id LIMIT 10
"""


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing edge rows and distinct other friends of every member with an edge."""
    _, edges = _graph(spark, tables_dir)
    return graph.out_degrees(edges)


OUT_DEGREES_SQL = f"""
WITH {_GRAPH_CTE}
SELECT src AS user_id, count(*) AS out_degree,
       count(DISTINCT CASE WHEN dst <> src THEN dst END) AS distinct_friends
FROM e GROUP BY src
"""


def pagerank(spark: SparkSession, tables_dir: str, tol: float = 0.1) -> DataFrame:
    """Tolerance-stopped PageRank of every member."""
    vertices, edges = _graph(spark, tables_dir)
    return graph.pagerank(vertices, edges, tol=tol)


# Delta propagation as a recursive query; deltas at or below the tolerance stop.
PAGERANK_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
w AS (SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS w FROM e),
d(id, delta) AS (
  SELECT user_id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT w.dst, 0.85 * sum(d.delta * w.w)
  FROM d JOIN w ON w.src = d.id
  WHERE round(d.delta, 12) > 0.1
  GROUP BY w.dst),
r AS (SELECT id, sum(delta) AS raw FROM d GROUP BY id)
SELECT id AS user_id, raw * count(*) OVER () / sum(raw) OVER () AS pagerank FROM r
"""


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each member of the undirected friend graph."""
    vertices, edges = _graph(spark, tables_dir)
    return graph.triangle_counts(vertices, edges)


_UNDIRECTED_CTE = """
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst)"""

TRIANGLE_COUNTS_SQL = f"""
WITH {_GRAPH_CTE}, {_UNDIRECTED_CTE},
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a
      JOIN u z ON z.a = x.a AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t
                                     UNION ALL SELECT r FROM t) GROUP BY id)
SELECT v.user_id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c ON c.id = v.user_id
"""


def undirected_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unordered friendship with whether it is mutual."""
    _, edges = _graph(spark, tables_dir)
    return graph.friend_pairs(edges)


UNDIRECTED_FRIEND_PAIRS_SQL = f"""
WITH {_GRAPH_CTE},
d AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, count(*) = 2 AS mutual
FROM d GROUP BY 1, 2
"""


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly connected component of every member, labelled by its smallest id."""
    vertices, edges = _graph(spark, tables_dir)
    return graph.strongly_connected_components(vertices, edges)


# Reachability closure; a vertex's component is the smallest id it reaches and is reached by.
_CLOSURE_CTE = """
l AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
reach(a, b) AS (SELECT src, dst FROM l UNION SELECT reach.a, l.dst FROM reach JOIN l ON reach.b = l.src),
scc AS (SELECT r1.b AS user_id, min(r1.a) AS m
        FROM reach r1 JOIN reach r2 ON r2.a = r1.b AND r2.b = r1.a GROUP BY r1.b),
scc_all AS (SELECT v.user_id, least(v.user_id, coalesce(s.m, v.user_id)) AS component
            FROM v LEFT JOIN scc s USING (user_id))"""

STRONGLY_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_CLOSURE_CTE}
SELECT user_id, component FROM scc_all
"""


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member count of every strongly connected component."""
    vertices, edges = _graph(spark, tables_dir)
    return graph.component_sizes(graph.strongly_connected_components(vertices, edges))


COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_CLOSURE_CTE}
SELECT component, count(*) AS size FROM scc_all GROUP BY component
"""


def user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable unique number for each distinct (user_id, name, fans) profile."""
    (members,) = tables(spark, tables_dir, "members")
    profiles = members.where(F.col("user_id").isNotNull())
    return indexing.lookup_ids(profiles, ["user_id", "name", "fans"]).select(
        "user_id", "name", "fans", "lookup_id")


def social_graph_report(spark: SparkSession, tables_dir: str, fraction: float = 1.0, k: int = 10,
                        output: str | None = None) -> DataFrame:
    """Top-``k`` fans, friends, PageRank and triangle leaderboards over a keyed member sample.

    Members are sampled by a keyed hash of user_id before the graph is built,
    so an edge survives only when both ends are sampled. The rendered report
    is written as one text file.
    """
    rows = social_leaderboards(spark, tables_dir, fraction, k).persist()
    target = output or new_output_dir(spark, "social-report")
    write_text_lines(render_social_lines(rows), target)
    return rows


def social_leaderboards(spark: SparkSession, tables_dir: str, fraction: float = 1.0,
                        k: int = 10) -> DataFrame:
    (members,) = tables(spark, tables_dir, "members")
    sampled = members.where(F.col("user_id").isNotNull() & below_fraction("g42", fraction, "user_id"))
    members, friendships = graph.friend_graph(sampled)
    ids, edges = graph.numbered(members, friendships)
    vertices = (members.join(ids, "user_id")
                .select(F.col("id").alias("user_id"), F.col("user_id").alias("member"), "name", "fans").persist())
    edges = edges.persist()
    names = vertices.select("user_id", "member", "name")

    def board(metric: str, scored: DataFrame, col: str) -> DataFrame:
        top = graph.ranked(scored.select("user_id", F.col(col).cast("double").alias("value")), "value", k)
        return top.join(names, "user_id").select(F.lit(metric).alias("metric"), "rank",
                                                 F.col("member").alias("user_id"), "name", "value")

    boards = [
        board("fans", vertices, "fans"),
        board("friends", graph.out_degrees(edges), "out_degree"),
        board("pagerank", graph.pagerank(vertices, edges, tol=0.1), "pagerank"),
        board("triangles", graph.triangle_counts(vertices, edges), "triangles"),
    ]
    result = boards[0]
    for b in boards[1:]:
        result = result.unionByName(b)
    return result


def social_report_lines(spark: SparkSession, tables_dir: str, fraction: float = 1.0,
                        output: str | None = None) -> DataFrame:
    """The social report as numbered text lines, written as one text file and read back."""
    rows = social_leaderboards(spark, tables_dir, fraction)
    target = output or new_output_dir(spark, "social-report")
    write_text_lines(render_social_lines(rows), target)
    return read_text_lines(spark, target)
