"""Link analysis over a directed graph given as ``[src, dst]`` links.

The rank iteration is a repeated sparse matrix-vector product: a join of
the links with the current ranks, then a sum per target. Each iteration's
ranks are checkpointed to the session's checkpoint folder, which cuts the
lineage and lets a lost executor's work be recovered from stable storage.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import with_position
from tessera.session import checkpointed, ensure_checkpoint_dir


def degrees(nodes: DataFrame, links: DataFrame, node: str = "node") -> DataFrame:
    """In- and out-degree of every node (0 when it has no such link)."""
    ins = links.groupBy(F.col("dst").alias(node)).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = links.groupBy(F.col("src").alias(node)).agg(F.count(F.lit(1)).alias("out_degree"))
    return (
        nodes.join(ins, node, "left")
        .join(outs, node, "left")
        .select(
            node,
            F.coalesce("in_degree", F.lit(0).cast("long")).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0).cast("long")).alias("out_degree"),
        )
    )


def triangle_counts(nodes: DataFrame, links: DataFrame, node: str = "node") -> DataFrame:
    """Neighbours of every node, and pairs of them that are neighbours themselves; links count in either direction.

    Each link is kept once, from its end with fewer neighbours to the other. No node then has more than the
    square root of twice the number of links, so a node that everyone links to does not pair all its neighbours.
    """
    either = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = links.where("src != dst").select(F.inline(either)).distinct()
    sizes = both.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    ranked = both.where("src < dst").join(sizes.toDF("src", "_n"), "src").join(sizes.toDF("dst", "_m"), "dst")
    ends = F.struct(F.col("_n").alias("n"), F.col("src").alias("id")), F.struct(F.col("_m").alias("n"), F.col("dst").alias("id"))
    ensure_checkpoint_dir(links.sparkSession)
    upward = ranked.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high")).checkpoint()
    corner = upward.select(F.col("low.id").alias("a"), F.col("high").alias("b"))
    wedges = corner.join(corner.toDF("a", "c"), "a").where("b < c").select("a", F.col("b.id").alias("b"), F.col("c.id").alias("c"))
    closing = upward.select(F.col("low.id").alias("b"), F.col("high.id").alias("c"))
    triangles = wedges.join(closing, ["b", "c"])
    found = triangles.select(F.explode(F.array("a", "b", "c")).alias(node)).groupBy(node).agg(F.count(F.lit(1)).alias("t"))
    none = F.lit(0).cast("long")
    return (
        nodes.join(sizes.toDF(node, "n"), node, "left")
        .join(found, node, "left")
        .select(node, F.coalesce("n", none).alias("n_neighbours"), F.coalesce("t", none).alias("n_triangles"))
    )


class RankResult(NamedTuple):
    ranks: DataFrame
    iterations: int
    change: float


def link_rank(
    nodes: DataFrame,
    links: DataFrame,
    node: str = "node",
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 1000,
    checkpoint_every: int = 5,
) -> RankResult:
    """Stationary rank with uniform teleport and dangling mass spread evenly.

    Solves ``r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + D/N)``
    where ``D`` is the rank held by nodes with no out-links. Iterates until
    the largest relative change of any rank is below ``tolerance`` and
    reports the number of iterations. ``links`` must be distinct pairs of
    nodes without self-links.

    The nodes are numbered first, so that no iteration handles their names.
    The links stay in executor storage where they were dealt by source;
    only ranks and the sums per target, combined per task, are shuffled.
    The new ranks are kept in executor storage too, and every
    ``checkpoint_every`` iterations checkpointed to the shared checkpoint
    folder, which bounds both the plan and what a lost executor has to
    recompute to that many iterations.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    names = with_position(nodes.select(F.col(node).alias("_name")), [F.col("_name")], pos="_id").checkpoint()
    n_nodes = names.count()
    if n_nodes == 0:
        return RankResult(nodes.select(node, F.lit(0.0).alias("rank")), 0, 0.0)
    names = names.where("_name IS NOT NULL")
    numbered = (
        links.join(names.select(F.col("_id").alias("_from"), F.col("_name").alias("src")), "src")
        .join(names.select(F.col("_id").alias("_to"), F.col("_name").alias("dst")), "dst")
        .select(F.col("_from").alias("src"), F.col("_to").alias("dst"))
        .checkpoint()
    )
    out_deg = numbered.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    # Every node's out-links with weight 1/out, plus one self row per node
    # that carries the node's own rank and dangling flag through the same
    # join, so each iteration reads the current ranks exactly once.
    edges = numbered.join(out_deg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w"), F.lit(None).cast("boolean").alias("_dangling")
    )
    selves = names.select(F.col("_id").alias("src")).join(out_deg, "src", "left").select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("_w"), F.col("_out").isNull().alias("_dangling")
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    adjacency = edges.unionByName(selves).repartition(parts, "src").persist()
    teleport = (1.0 - damping) / n_nodes
    ranks = names.select(F.col("_id").alias("src"), F.lit(1.0 / n_nodes).alias("rank"))
    dangling_mass = adjacency.where("_dangling").count() / n_nodes
    iterations, change, previous = 0, float("inf"), None
    while iterations < max_iterations and change >= tolerance:
        own = F.col("_dangling").isNotNull()
        # The ranks, one short row per node, are looked up by hash; the links need not be sorted for it.
        spread = adjacency.join(ranks.hint("shuffle_hash"), "src").select(
            F.col("dst").alias("src"),
            (F.col("rank") * F.col("_w")).alias("_in"),
            F.when(own, F.col("rank")).alias("_prev"),
            "_dangling",
        )
        new = spread.groupBy("src").agg(
            F.sum("_in").alias("_in"), F.max("_prev").alias("_prev"), F.max("_dangling").alias("_dangling")
        ).select(
            "src",
            "_dangling",
            (F.lit(teleport) + F.lit(damping) * (F.col("_in") + F.lit(dangling_mass / n_nodes))).alias("rank"),
            "_prev",
        )
        iterations += 1
        # Kept in executor storage; every few iterations also checkpointed,
        # which writes the stored partitions and cuts the lineage.
        cached = new.persist()
        if iterations % checkpoint_every == 0:
            new = cached.checkpoint()
        else:
            new = cached
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("_dangling"), F.col("rank"))).alias("dangling"),
        ).first()
        change = float(stats["change"])
        dangling_mass = float(stats["dangling"] or 0.0)
        if previous is not None:
            previous.unpersist()
        previous = cached
        ranks = new.select("src", "rank")
    if change >= tolerance:
        raise RuntimeError(f"ranks still change by {change:g} after {iterations} iterations")
    result = names.join(ranks, F.col("_id") == F.col("src")).select(F.col("_name").alias(node), "rank").checkpoint()
    if previous is not None:
        previous.unpersist()
    adjacency.unpersist()
    return RankResult(result, iterations, change)


class ComponentResult(NamedTuple):
    labels: DataFrame
    iterations: int


def _to_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` ``[a, b]`` with the smallest ``b`` of each ``a`` as ``least``; one combined row per task and ``a``."""
    least = pairs.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("least"))
    return pairs.join(least, F.col("a") == F.col("_a")).drop("_a")


def connected_components(
    nodes: DataFrame, links: DataFrame, node: str = "node", max_iterations: int = 200
) -> ComponentResult:
    """Weakly connected components: each node labelled with the smallest node of its component.

    Every iteration links each node's larger neighbours, then its smaller
    ones, to the smallest node that it sees. The number of links never
    grows, and chains shorten by about half each time, so the iterations
    follow the logarithm of the longest path. The links are checkpointed
    after each iteration. Fails if they still change after ``max_iterations``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = checkpointed(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    iterations, before = 0, None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        if iterations == max_iterations:
            raise RuntimeError(f"components still change after {max_iterations} iterations")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            _to_least(both)
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        smaller = _to_least(larger)
        ends = F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        edges = checkpointed(smaller.select(F.inline(ends)).where(F.col("a") != F.col("b")).distinct())
        before, iterations = state, iterations + 1
    labelled = nodes.select(F.col(node)).join(edges, F.col(node) == F.col("a"), "left")
    return ComponentResult(labelled.select(node, F.coalesce("b", node).alias("component")), iterations)
