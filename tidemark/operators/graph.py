"""Iterative graph jobs on DataFrames: connected components and parent chains.

Both iterate joins until nothing changes, cutting lineage with a reliable
checkpoint every round so the plan stays small and a lost executor only
recomputes the last round. The only values brought to the driver are
one number per round that tells whether anything changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def _jump(labels: DataFrame) -> DataFrame:
    """Replace each label by its own label's label (pointer jumping)."""
    a, b = labels.alias("a"), labels.alias("b")
    return a.join(b, F.col("a.label") == F.col("b.id"), "left").select(
        F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")
    )


def _checkpoint_with_sum(labels: DataFrame) -> tuple[DataFrame, object]:
    """Checkpoint the labels and, in the same job, observe the sum of labels."""
    seen = Observation("labels")
    kept = cut_lineage(labels.observe(seen, F.sum(F.col("label").cast("decimal(38,0)")).alias("total")))
    return kept, seen.get["total"]


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has columns ``src, dst`` (undirected; self-loops and repeats
    are ignored); ``nodes`` (column ``id``) adds isolated nodes.

    Nodes sharing a label form a group. Each round every group adopts the
    smallest label seen on any edge leaving any of its members (so whole
    groups merge, as in Boruvka's algorithm), then labels jump once to
    their label's label. The number of groups in a component at least
    halves per round, so rounds grow with the logarithm of component size,
    not with chain length. Labels only decrease, so an unchanged sum of
    labels (observed while checkpointing) proves convergence. Returns
    ``id, component_id, component_size``.
    """
    # Both directions come from one reading: links computed twice may differ, and a one-way link joins nothing.
    turned = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.filter(F.col("src") != F.col("dst")).select(F.inline(F.array(F.struct("src", "dst"), turned)))
    links = cut_lineage(both.distinct())
    ids = links.select(F.col("src").alias("id"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select("id"))
    labels, total = _checkpoint_with_sum(ids.distinct().withColumn("label", F.col("id")))
    for _ in range(max_rounds):
        neighbour_min = links.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy("src").agg(F.min("label").alias("_nbr"))
        seen = labels.join(neighbour_min.withColumnRenamed("src", "id"), "id", "left").select(
            "id", "label", F.least("label", F.coalesce("_nbr", "label")).alias("_seen")
        )
        group_min = seen.groupBy("label").agg(F.min("_seen").alias("_group"))
        merged = seen.join(group_min, "label").select("id", F.least("_seen", "_group").alias("label"))
        labels, new_total = _checkpoint_with_sum(_jump(merged))
        if new_total == total:
            break
        total = new_total
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component_id"), F.col("component_size").cast("bigint"))


def resolve_parents(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow parent links from every node to its ultimate parent.

    ``links`` has one row per node: ``id, parent`` (``parent`` NULL for a
    root). Outcomes: ``root`` when a NULL parent is reached (ultimate
    parent is the last node, depth the steps taken); ``dangling`` when a
    parent is not a node (ultimate parent is the last known node);
    ``cycle`` when a node repeats (ultimate parent and depth NULL).

    Pointer jumping: each unresolved node keeps a pointer and the steps to
    it; each round it adopts its pointer's result if that is resolved,
    else jumps to its pointer's pointer, doubling the distance. A round
    in which nothing resolves leaves only nodes that reach a cycle.
    """
    node_ids = links.select("id")
    known = links.join(node_ids.withColumnRenamed("id", "parent").withColumn("_known", F.lit(True)), "parent", "left")
    state = known.select(
        "id",
        F.when(F.col("parent").isNull() | F.col("_known").isNull(), None).otherwise(F.col("parent")).alias("ptr"),
        F.lit(1).alias("dist"),
        F.when(F.col("parent").isNull(), F.col("id")).when(F.col("_known").isNull(), F.col("id")).alias("ultimate"),
        F.when(F.col("parent").isNull(), 0).when(F.col("_known").isNull(), 0).alias("depth"),
        F.when(F.col("parent").isNull(), "root")
        .when(F.col("_known").isNull(), "dangling")
        .when(F.col("parent") == F.col("id"), "cycle")
        .alias("outcome"),
    )
    state = cut_lineage(state)
    for _ in range(max_rounds):
        open_nodes = state.filter(F.col("outcome").isNull())
        if open_nodes.isEmpty():
            break
        target = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("ultimate").alias("t_ultimate"),
            F.col("depth").alias("t_depth"),
            F.col("outcome").alias("t_outcome"),
        )
        stepped = open_nodes.join(target, "ptr", "left")
        resolved_now = F.col("t_outcome").isNotNull()
        cycle_now = F.col("t_ptr") == F.col("id")
        advanced = stepped.select(
            "id",
            F.when(resolved_now, None).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(resolved_now, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(resolved_now & (F.col("t_outcome") != "cycle"), F.col("t_ultimate")).alias("ultimate"),
            F.when(resolved_now & (F.col("t_outcome") != "cycle"), F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(resolved_now, F.col("t_outcome")).when(cycle_now, "cycle").alias("outcome"),
        )
        done = state.filter(F.col("outcome").isNotNull())
        new_state = cut_lineage(done.unionByName(advanced))
        progressed = new_state.filter(F.col("outcome").isNotNull()).count() - done.count()
        state = new_state
        if progressed == 0:
            state = state.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("cycle")))
            break
    return state.select(
        "id",
        F.when(F.col("outcome") == "cycle", None).otherwise(F.col("ultimate")).alias("ultimate_parent_id"),
        F.when(F.col("outcome") == "cycle", None).otherwise(F.col("depth")).cast("int").alias("depth"),
        "outcome",
    )
