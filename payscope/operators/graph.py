"""Buyer-seller network analytics: edges, connected components, rankings and centrality.

Graphs are simple and undirected: ``edges(src, dst)`` with ``src < dst`` and
vertices that exist only as edge endpoints. All loops run as Spark jobs over
DataFrames; the driver only sees convergence scalars.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import with_scalars
from payscope.operators.ordered import SEQ, join_groups, sequence_within
from payscope.operators.rules import attach_party_flags
from payscope.session import checkpoint_dir


def fraud_edges(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Buyer and seller of non-self payments with a flagged side, repeats kept.

    The buyer counts when its fraud or blacklist flag is 1; the seller counts
    when either flag is 1 or unknown, so an unregistered seller is flagged and
    an unregistered buyer is not.
    """
    rows = tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull()
                    & (F.col("buyer_id") != F.col("seller_id")))
    j = attach_party_flags(rows, companies)
    buyer = F.coalesce((F.col("buyer_fraud_flag") == 1) | (F.col("buyer_blacklist_flag") == 1), F.lit(False))
    seller = F.coalesce(F.col("seller_fraud_flag"), F.lit(1)) == 1
    seller = seller | (F.coalesce(F.col("seller_blacklist_flag"), F.lit(1)) == 1)
    return j.where(buyer | seller).select("buyer_id", "seller_id")


def simple_edges(pairs: DataFrame, a: str = "buyer_id", b: str = "seller_id") -> DataFrame:
    """Collapse payments into unordered edges ``src < dst``; self-payments and null ends give none."""
    return (pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct())


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct edge endpoints as ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest member of u's neighbourhood."""
    adj = _both_ways(e)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (join_groups(adj, m, ["u"]).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    adj = _both_ways(e).where(F.col("v") <= F.col("u"))
    m = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = join_groups(adj, m, ["u"]).select(F.col("v").alias("a"), "m")
    own = m.select(F.col("u").alias("a"), "m")
    return linked.unionByName(own).where(F.col("a") != F.col("m")).select(
        F.col("a").alias("src"), F.col("m").alias("dst"))


def _canonical(e: DataFrame) -> DataFrame:
    return e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def _is_stars(e: DataFrame) -> bool:
    """Whether every child (``dst``) has one parent (``src``) and no parent is itself a child."""
    ends = F.array(F.struct(F.col("dst").alias("id"), F.lit(1).alias("child"), F.lit(0).alias("parent")),
                   F.struct(F.col("src").alias("id"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    roles = e.select(F.explode(ends).alias("end")).groupBy("end.id").agg(
        F.sum("end.child").alias("parents"), F.max("end.parent").alias("is_parent"))
    return roles.where((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("is_parent") == 1))).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``id`` and ``component`` (smallest member id) for every vertex.

    Alternates large-star and small-star rounds (Kiveris et al., SoCC 2014)
    until the edges form stars around component minima, which takes
    O(log^2 n) rounds. Each round's edges are checkpointed to the shared
    checkpoint folder, cutting lineage and surviving executor loss.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = _canonical(edges).checkpoint()
    verts = vertices(e)
    for _ in range(max_rounds):
        e = _canonical(_large_star(e)).checkpoint()
        e = _canonical(_small_star(e)).checkpoint()
        if _is_stars(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    parent = e.select(F.col("dst").alias("id"), F.col("src").alias("component"))
    return (verts.join(parent, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    """Vertices per component and its size rank (largest first, ties to the smaller id).

    A component ranks behind all larger ones and the equal ones with a smaller
    id. There are few distinct sizes (at most the square root of twice the
    vertex count), so their table is broadcast.
    """
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("vertex_count"))
    larger = Window.orderBy(F.col("vertex_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = (sizes.groupBy("vertex_count").agg(F.count(F.lit(1)).alias("_n"))
              .select("vertex_count", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_larger")))
    return (sequence_within(sizes, ["vertex_count"], ["component"]).join(F.broadcast(counts), "vertex_count")
            .select("component", "vertex_count", (F.col("_larger") + F.col(SEQ)).alias("size_rank")))


def component_at_rank(components: DataFrame, rank: int = 1) -> DataFrame:
    """One-row table with the component id at ``rank`` (empty when there is none)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("vertex_count"))
    return (sizes.orderBy(F.col("vertex_count").desc(), "component").offset(rank - 1).limit(1)
            .select("component", "vertex_count"))


def select_component(components: DataFrame, rank: int = 1, complement: bool = False) -> DataFrame:
    """Vertices (``id``, ``component``) of the rank-th component, or of everything outside it."""
    chosen = F.broadcast(component_at_rank(components, rank).select("component"))
    return components.join(chosen, "component", "left_anti" if complement else "left_semi") \
        .select("id", "component")


def subgraph(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Edges with both ends in ``members`` (``id``)."""
    ids = members.select("id")
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"))


def degrees(edges: DataFrame) -> DataFrame:
    """Distinct neighbours per vertex of a simple graph."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def degree_centrality(edges: DataFrame, k: int = 5) -> DataFrame:
    """Top k vertices by degree / (n - 1), n the vertex count; ties to the smaller id."""
    d = degrees(edges)
    n = d.agg(F.count(F.lit(1)).alias("_n"))
    return (with_scalars(d, n)
            .select("id", "degree", F.try_divide(F.col("degree").cast("double"), F.col("_n") - 1)
                    .alias("degree_centrality"))
            .orderBy(F.col("degree_centrality").desc(), "id").limit(k))


def eigenvector_centrality(edges: DataFrame, max_rounds: int = 500, tol: float = 1e-7, steps: int = 4) -> DataFrame:
    """Principal eigenvector of the adjacency matrix A of a connected graph, unit L2 norm.

    Power iteration on A + cI, which has the same eigenvectors; c stands as a
    loop at every vertex, so one step is one join and one grouped sum. The
    first rounds use c = 1, which already keeps bipartite graphs such as stars
    from oscillating; then c is half the estimated top eigenvalue, which holds
    the negative eigenvalues at a third of the top one. A round takes
    ``steps`` steps in one job and checkpoints the vector, so plans stay
    shallow and a lost executor repeats one round.

    The error shrinks by a steady factor q per round, so after a change d it
    is about d * q / (1 - q), more where a slow part shows late. The loop stops when that is below
    ``tol`` times the largest score. Returns ``id`` and
    ``eigenvector_centrality`` for every vertex.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = vertices(edges).checkpoint()
    adj = _both_ways(edges).unionByName(nodes.select(F.col("id").alias("u"), F.col("id").alias("v"))).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, eigenvector_centrality double")
    x, shift, before = nodes.withColumn("x", F.lit(1.0 / math.sqrt(n))), 1.0, math.inf
    for round_ in range(max_rounds):
        y = x
        for _ in range(steps):
            weight = F.when(F.col("u") == F.col("v"), F.lit(shift)).otherwise(F.lit(1.0))
            y = (adj.join(y.select(F.col("id").alias("v"), "x"), "v")
                 .groupBy(F.col("u").alias("id")).agg(F.sum(F.col("x") * weight).alias("x")))
        t = y.withColumnRenamed("x", "y").join(x, "id").checkpoint()
        norm = math.sqrt(t.agg(F.sum(F.col("y") * F.col("y"))).first()[0])
        new = F.col("y") / F.lit(norm)
        change, top = t.agg(F.max(F.abs(new - F.col("x"))), F.max(new)).first()
        x = t.select("id", new.alias("x"))
        q = change / before if before < math.inf else 1.0
        if change <= 1e-14 * top or (q < 1 and change * q / (1 - q) < tol * top):
            return x.select("id", F.col("x").alias("eigenvector_centrality"))
        before = change
        if round_ == 1:
            shift, before = max(1.0, (norm ** (1 / steps) - shift) / 2), math.inf
    raise RuntimeError(f"eigenvector centrality did not converge in {max_rounds} rounds")


def top_scores(scores: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The k highest scores, ties to the smaller id."""
    return scores.orderBy(F.col(column).desc(), "id").limit(k)


def central_node_profile(edges: DataFrame, companies: DataFrame) -> DataFrame:
    """Company rows of the vertex with the most neighbours (ties to the smaller id)."""
    top = F.broadcast(degrees(edges).orderBy(F.col("degree").desc(), "id").limit(1))
    return top.join(companies, top["id"] == companies["company_id"]).select("id", "degree", *companies.columns)


def graph_node_table(edges: DataFrame) -> DataFrame:
    """``id``, ``degree`` and ``is_hub`` (1 for the highest degree, ties to the smaller id)."""
    d = degrees(edges)
    hub = F.broadcast(d.orderBy(F.col("degree").desc(), "id").limit(1).select(F.col("id").alias("_hub")))
    return d.join(hub, F.col("id") == F.col("_hub"), "left").select(
        "id", "degree", F.col("_hub").isNotNull().cast("int").alias("is_hub"))


def registration_coverage(components: DataFrame, companies: DataFrame) -> DataFrame:
    """Registered and unregistered vertices, for the whole graph and outside the largest component."""
    known = companies.select(F.col("company_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    marked = (components.join(known.withColumn("_reg", F.lit(True)), "id", "left")
              .withColumn("_reg", F.coalesce("_reg", F.lit(False))))
    outside = select_component(components, 1, complement=True).select("id").withColumn("_out", F.lit(True))
    marked = marked.join(outside, "id", "left").withColumn("_out", F.coalesce("_out", F.lit(False)))
    agg = marked.agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_reg").alias("_r"),
        F.count_if("_out").alias("_on"), F.count_if(F.col("_out") & F.col("_reg")).alias("_or"))
    whole_unreg = F.col("_n") - F.col("_r")
    out_unreg = F.col("_on") - F.col("_or")

    def row(scope, n, reg, unreg):
        return agg.select(F.lit(scope).alias("scope"), n.cast("bigint").alias("vertex_count"),
                          reg.cast("bigint").alias("registered"), unreg.cast("bigint").alias("unregistered"),
                          F.try_divide(unreg * F.lit(100.0), n).alias("unregistered_pct"),
                          F.try_divide(unreg * F.lit(100.0), whole_unreg).alias("share_of_unregistered_pct"))

    return row("whole_graph", F.col("_n"), F.col("_r"), whole_unreg).unionByName(
        row("outside_largest", F.col("_on"), F.col("_or"), out_unreg))


def component_transactions(tx: DataFrame, members: DataFrame) -> DataFrame:
    """Non-self payments with both parties in ``members`` (``id``)."""
    ids = members.select("id")
    return (tx.where(F.col("buyer_id") != F.col("seller_id"))
            .join(ids.withColumnRenamed("id", "buyer_id"), "buyer_id", "left_semi")
            .join(ids.withColumnRenamed("id", "seller_id"), "seller_id", "left_semi")
            .select(*tx.columns))


def component_members(companies: DataFrame, members: DataFrame) -> DataFrame:
    """Company rows whose id is in ``members`` (``id``)."""
    return companies.join(members.select(F.col("id").alias("company_id")), "company_id", "left_semi")
