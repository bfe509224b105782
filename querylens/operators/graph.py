"""Connected groups of tables that slow statements use together.

Tables referenced by one query class are linked. Instead of emitting every
pair of a class's tables, each table is linked to the class's smallest table
(a star per class), which gives the same components with edges linear in the
references. Components then come from iterative minimum-label propagation over
the edge list with pointer jumping (a node also adopts its label's label, so
paths shrink geometrically): every round is two joins and an aggregation, rounds stop when no
label changes, and the label table is checkpointed to the shared checkpoint
folder every round so each round plans and runs in constant size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.digest import event_tables
from querylens.session import checkpoint_dir, checkpointed


def class_table_sets(classed: DataFrame) -> DataFrame:
    groups = event_tables(classed)
    return (
        groups.select("class_id", F.explode("tables").alias("table_name")).distinct()
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Runs until no label changes, however long the paths are.

    ``edges`` has columns (src, dst) and is treated as undirected; ``nodes``
    has column node.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpointed(both.distinct())
    labels = checkpointed(nodes.select("node", F.col("node").alias("label")).distinct())
    changed = 1
    while changed:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label").alias("offer"))
        hop = labels.join(offered.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        # Pointer jumping: a node also takes the label of its label.
        jumped = hop.join(hop.select(F.col("node").alias("label"), F.col("label").alias("via")), "label", "left")
        new = checkpointed(jumped.select("node", F.least("label", F.coalesce("via", "label")).alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
    return labels.select("node", F.col("label").alias("component"))


def table_coaccess_components(classed: DataFrame) -> DataFrame:
    sets = class_table_sets(classed)
    hub = sets.groupBy("class_id").agg(F.min(F.col("table_name").cast("binary")).cast("string").alias("hub"))
    edges = sets.join(hub, "class_id").select(F.col("table_name").alias("src"), F.col("hub").alias("dst"))
    nodes = sets.select(F.col("table_name").alias("node")).distinct()
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("table_name"), "component", F.col("component_size").cast("bigint"))
