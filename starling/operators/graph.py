"""The friend graph as DataFrames, and the graph algorithms that run on it.

Vertices are ``(user_id, name, fans)``; edges are ``(src, dst, dst_fans)``
with one row per resolved friend-list entry, so repeated entries and
self-loops stay as parallel edges. Iterative algorithms cut their lineage
with ``checkpoint()`` every round, so a lost executor recomputes at most one
round, and they raise instead of returning partial results when a round cap
is reached.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.lists import split_list
from starling.operators.indexing import dense_index
from starling.session import bucketed_table, new_output_dir, scratch_root

# Deltas below this are zero at the precision that PageRank compares them with.
ROUNDED_TO_ZERO = 5e-13


class NotConvergedError(RuntimeError):
    """An iterative graph job hit its round cap before converging."""


def _vertex_order() -> list[Column]:
    return [F.coalesce(F.col("fans"), F.lit(0)).desc(), F.col("name").asc_nulls_last(),
            F.col("review_count").desc_nulls_last(), F.col("friends").asc_nulls_last(),
            F.col("member_since").asc_nulls_last(), F.col("elite").asc_nulls_last()]


def chosen_profiles(members: DataFrame) -> DataFrame:
    """One row per non-null user_id: highest fans (null as 0), then lowest name (null last)."""
    best = Window.partitionBy("user_id").orderBy(*_vertex_order())
    return (members.where(F.col("user_id").isNotNull())
            .withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1).drop("_rn"))


def friend_graph(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(user_id, name, fans)`` and resolved edges ``(src, dst, dst_fans)``.

    Entries that name no vertex are dropped by an inner join. A member that
    everyone lists is a hot join key; adaptive execution splits that skewed
    partition instead of sending it to a single task.
    """
    profiles = chosen_profiles(members).select(
        "user_id", "name", F.coalesce(F.col("fans"), F.lit(0)).alias("fans"), "friends")
    vertices = profiles.select("user_id", "name", "fans")
    listed = F.col("friends")
    entries = (profiles.where(listed.isNotNull() & (listed != "") & (listed != "None"))
               .select(F.col("user_id").alias("src"), F.explode(split_list("friends")).alias("dst")))
    targets = vertices.select(F.col("user_id").alias("dst"), F.col("fans").alias("dst_fans"))
    edges = entries.join(targets, "dst").select("src", "dst", "dst_fans")
    return vertices, edges


def numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A number ``id`` for each ``user_id``, in the same order, and the edges ``(src, dst)`` between numbers.

    Numbers take a fraction of the room of ids wherever a graph job shuffles or writes them.
    """
    names = dense_index(vertices, "user_id", "id").checkpoint()
    links = edges.select("src", "dst")
    for end in ("src", "dst"):
        links = links.join(names.withColumnRenamed("user_id", end), end).drop(end).withColumnRenamed("id", end)
    return names, links.select("src", "dst")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows per source (repeats and self-loops counted) and distinct other targets."""
    return edges.groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.countDistinct(F.when(F.col("dst") != F.col("src"), F.col("dst"))).alias("distinct_friends"),
    )


def ranked(df: DataFrame, metric: str, k: int, id_col: str = "user_id") -> DataFrame:
    """The ``k`` rows with the highest ``metric``, ties by id, numbered 1..k."""
    order = [F.col(metric).desc(), F.col(id_col).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_fans(vertices: DataFrame, k: int = 10) -> DataFrame:
    return ranked(vertices, "fans", k).select("rank", "user_id", "name", "fans")


def most_friends(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    degrees = out_degrees(edges).join(vertices.select("user_id", "name"), "user_id")
    return ranked(degrees, "out_degree", k).select("rank", "user_id", "name", "out_degree")


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.1, reset: float = 0.15,
             max_rounds: int | None = None) -> DataFrame:
    """Tolerance-stopped PageRank, as a delta-propagating loop of joins.

    Every vertex starts with rank = delta = ``reset``. Each round, vertices
    whose delta (rounded to 12 decimals) exceeds ``tol`` send delta/out-degree
    along each edge copy; receivers set delta to (1 - reset) x the sum and add
    it to their rank. Ranks are finally rescaled to sum to the vertex count.
    All deltas together shrink by 1 - reset or more in a round, which bounds
    the rounds needed; ``max_rounds`` sets a tighter limit, and reaching it is
    an error.
    The weighted link table does not change between rounds: it is written
    once as a table bucketed by source, so no round shuffles the links again;
    each round shuffles only the active deltas, the messages and the
    per-vertex state, which is checkpointed to cut the lineage.
    """
    spark = vertices.sparkSession
    scratch_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    damping = 1.0 - reset
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_copies"))
                .join(degree, "src")
                .select("src", "dst", (F.col("_copies") / F.col("_deg")).alias("weight")))
    links = bucketed_table(weighted, "src", parts, "pagerank_links")
    state = (vertices.select(F.col("user_id").alias("id"), F.lit(reset).alias("rank"),
                             F.lit(reset).alias("delta"))
             .repartition(parts, "id").checkpoint())
    if max_rounds is None:
        excess = state.count() * reset / max(tol, ROUNDED_TO_ZERO)
        max_rounds = 2 + (ceil(log(excess) / -log(damping)) if excess > 1 and damping > 0 else 0)
    for _ in range(max_rounds):
        senders = state.where(F.round("delta", 12) > F.lit(tol)).select(F.col("id").alias("src"), "delta")
        if senders.isEmpty():
            break
        received = (links.join(senders, "src")
                    .groupBy(F.col("dst").alias("id"))
                    .agg(F.sum(F.col("delta") * F.col("weight")).alias("_in")))
        fresh = F.coalesce(F.lit(damping) * F.col("_in"), F.lit(0.0))
        state = (state.join(received, "id", "left")
                 .select("id", (F.col("rank") + fresh).alias("rank"), fresh.alias("delta"))
                 .checkpoint())
    else:
        raise NotConvergedError(f"PageRank did not converge within {max_rounds} rounds")
    n, total = state.agg(F.count(F.lit(1)), F.sum("rank")).first()
    scale = F.lit(float(n) / total) if n else F.lit(1.0)
    return state.select(F.col("id").alias("user_id"), (F.col("rank") * scale).alias("pagerank"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a < b`` joined by an edge either way."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Each unordered friendship once, with whether both members list each other."""
    directed = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    return (directed.groupBy(F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"))
            .agg((F.count(F.lit(1)) == 2).alias("mutual")))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph; 0 when none.

    Each edge is oriented from the endpoint with the lower (degree, id) to the
    higher, so every vertex has at most sqrt(2m) out-neighbours. A triangle is
    then found exactly once as a two-step path x -> y -> z closed by x -> z.
    Hubs end up at the head of their edges, which bounds the paths through them
    and keeps the busiest member from dominating a task.
    """
    pairs = undirected_edges(edges)
    degree = (pairs.select(F.col("a").alias("v")).unionAll(pairs.select(F.col("b").alias("v")))
              .groupBy("v").agg(F.count(F.lit(1)).alias("deg")))
    da = degree.select(F.col("v").alias("a"), F.col("deg").alias("deg_a"))
    db = degree.select(F.col("v").alias("b"), F.col("deg").alias("deg_b"))
    with_deg = pairs.join(da, "a").join(db, "b")
    a_first = (F.col("deg_a") < F.col("deg_b")) | ((F.col("deg_a") == F.col("deg_b")) & (F.col("a") < F.col("b")))
    oriented = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
    ).persist()
    first = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    second = oriented.select(F.col("lo").alias("y"), F.col("hi").alias("z"))
    closing = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("z"))
    triangles = first.join(second, "y").join(closing, ["x", "z"], "left_semi")
    corners = (triangles.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices.select("user_id").join(corners, "user_id", "left")
            .select("user_id", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")))


def strongly_connected_components(vertices: DataFrame, edges: DataFrame,
                                  max_rounds: int = 10000) -> DataFrame:
    """Component of every vertex, labelled by the smallest user_id in it.

    Repeats three steps until no vertex is left: trim vertices with no
    incoming or no outgoing edge (each is its own component) until none is
    left, which takes half as many rounds as the longest path has vertices; colour every
    vertex with the smallest id that reaches it; and collect, for each colour,
    the vertices that reach the colour's root backwards within the colour.
    Those form the root's component, and the root is its smallest id. Edges
    between colours can then be dropped. ``max_rounds`` caps the join rounds;
    reaching it raises ``NotConvergedError`` rather than return partial labels.
    The rounds work on numbers instead of ids.
    """
    spark = vertices.sparkSession
    scratch_root(spark)
    rounds = 0

    def tick() -> None:
        nonlocal rounds
        rounds += 1
        if rounds > max_rounds:
            raise NotConvergedError(f"components not resolved within {max_rounds} rounds")

    names, links = numbered(vertices, edges.where(F.col("src") != F.col("dst")))
    nodes, links = names.select("id"), links.distinct().checkpoint()
    found: list[DataFrame] = []
    n_nodes = nodes.count()
    while n_nodes:
        while n_nodes:
            tick()
            has_in = links.select(F.col("dst").alias("id"))
            has_out = links.select(F.col("src").alias("id"))
            keep = nodes.join(has_in, "id", "left_semi").join(has_out, "id", "left_semi").checkpoint()
            n_keep = keep.count()
            if n_keep == n_nodes:
                break
            found.append(nodes.join(keep, "id", "left_anti").select("id", F.col("id").alias("component")))
            nodes, n_nodes = keep, n_keep
            links = (links.join(keep.select(F.col("id").alias("src")), "src", "left_semi")
                     .join(keep.select(F.col("id").alias("dst")), "dst", "left_semi").checkpoint())
        if n_nodes == 0:
            break
        # Forward colouring: the smallest id that reaches each vertex.
        colour = nodes.select("id", F.col("id").alias("colour")).checkpoint()
        while True:
            tick()
            pushed = (links.join(colour.withColumnRenamed("id", "src"), "src")
                      .groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("_in")))
            nxt = (colour.join(pushed, "id", "left")
                   .select("id", F.least("colour", F.coalesce("_in", "colour")).alias("colour"),
                           (F.col("_in") < F.col("colour")).alias("_changed"))
                   .checkpoint())
            colour = nxt.select("id", "colour")
            if nxt.where("_changed").isEmpty():
                break
        # Backward search from each root inside its colour.
        same = (links.join(colour.withColumnRenamed("id", "src").withColumnRenamed("colour", "c_src"), "src")
                .join(colour.withColumnRenamed("id", "dst").withColumnRenamed("colour", "c_dst"), "dst")
                .where(F.col("c_src") == F.col("c_dst"))
                .select("src", "dst", F.col("c_src").alias("colour")).persist())
        # Every round writes the vertices it found; what is reached so far is read back as one table.
        pieces, piece = new_output_dir(spark, "components-reached"), 0
        step = colour.where(F.col("id") == F.col("colour"))
        while True:
            tick()
            step.write.parquet(f"{pieces}/piece={piece}")
            frontier = spark.read.schema("id long, colour long").parquet(f"{pieces}/piece={piece}")
            reached = spark.read.schema("id long, colour long, piece int").parquet(pieces).drop("piece")
            if frontier.isEmpty():
                break
            step = (same.join(frontier.withColumnRenamed("id", "dst"), ["dst", "colour"])
                    .select(F.col("src").alias("id"), "colour").distinct()
                    .join(reached.select("id"), "id", "left_anti"))
            piece += 1
        component = reached.select("id", F.col("colour").alias("component"))
        found.append(component)
        nodes = nodes.join(component, "id", "left_anti").checkpoint()
        n_nodes = nodes.count()
        links = (same.join(component.select(F.col("id").alias("src")), "src", "left_anti")
                 .join(component.select(F.col("id").alias("dst")), "dst", "left_anti")
                 .select("src", "dst").checkpoint())
        same.unpersist()
    if not found:
        return spark.createDataFrame([], "user_id string, component string")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    roots = names.select(F.col("id").alias("component"), F.col("user_id").alias("root"))
    return result.join(names, "id").join(roots, "component").select("user_id", F.col("root").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
