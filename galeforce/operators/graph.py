"""Connected components of an undirected graph held as DataFrames.

Labels start as the smallest id among each node and its neighbours and shrink by two steps per round until nothing changes:

1. every node takes the smallest label among itself and those neighbours whose label changed in the round before;
2. every node then takes the label of its label (pointer jumping), which halves chain lengths and
   makes the number of rounds grow with the logarithm of the component diameter rather than the
   diameter itself.

A label is always a node of the same component and never larger than the node, so at the fixed
point every node carries the smallest id of its component. Each round is a pair of joins and one
aggregation on the distributed edge and label tables; the lineage is cut after every round by a
reliable checkpoint to the session's checkpoint folder, so a lost executor recomputes one round at
most. Only whether labels changed reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.session import compact, release_shuffles, tasks_for


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (direction ignored). Edge
    endpoints missing from ``nodes`` are nodes too.
    """
    spark = nodes.sparkSession
    both = compact(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    # The given nodes and every edge endpoint.
    everyone = nodes.select("node", F.col("node").alias("label")).unionByName(both.select(F.col("src").alias("node"), F.least("src", "dst").alias("label")))
    labels = everyone.groupBy("node").agg(F.min("label").alias("label"))
    labels = compact(labels.withColumn("changed", F.col("label") != F.col("node")))
    tasks = tasks_for(spark, both.count() + labels.count())
    while not labels.where("changed").isEmpty():
        changed = labels.where("changed")
        offers = both.join(changed, both["src"] == changed["node"]).select(F.col("dst").alias("node"), "label", F.lit(None).alias("old"))
        # Each node's own label comes along, so the written round tells which labels it changed.
        own = labels.select("node", "label", F.col("label").alias("old"))
        offered = own.unionByName(offers.coalesce(tasks))
        smallest = offered.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parent = smallest.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        label = F.least(F.col("label"), F.col("p_label"))
        jumped = smallest.coalesce(tasks).join(parent, F.col("label") == F.col("p_node"))
        labels = jumped.select("node", label.alias("label"), (label != F.col("old")).alias("changed")).coalesce(tasks).checkpoint()
        release_shuffles(spark)
    return labels.select("node", F.col("label").alias("component"))


def spanning_forest(edges: DataFrame) -> DataFrame:
    """(node, parent, root) of a shortest-path tree in every component; a root has no parent.

    ``edges`` has ``src`` and ``dst`` (direction ignored). The trees grow from the smallest node of each component by one
    layer a round, so the number of rounds is the longest of the shortest paths from there.
    """
    both = compact(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    parts = connected_components(both.select(F.col("src").alias("node")).limit(0), both)
    layer = parts.where("node = component").select("node", F.lit(None).cast(both.schema["src"].dataType).alias("parent"), F.col("node").alias("root"))
    reached = layer = layer.checkpoint()
    while not layer.isEmpty():
        found = both.join(layer.select(F.col("node").alias("src"), "root"), "src").groupBy(F.col("dst").alias("node"))
        layer = found.agg(F.min("src").alias("parent"), F.any_value("root").alias("root")).join(reached, "node", "left_anti").checkpoint()
        reached = reached.unionByName(layer)
    return reached.checkpoint()


def bridges(edges: DataFrame) -> DataFrame:
    """(src, dst, cut_off): edges without which their component falls in two, and the nodes in the smaller part.

    ``edges`` has ``src`` and ``dst`` (direction ignored, repeats count once). Only edges of a spanning tree can be bridges. Every other edge has a
    64-bit hash, which both of its ends carry. Combined by exclusive or over a subtree, the hashes of edges inside it cancel out: zero
    remains if no other edge leads out, and otherwise only by a chance of 1 in 2**64. Subtrees are summed by doubling steps, so
    their rounds grow with the logarithm of the depth.
    """
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    forest = spanning_forest(pairs)
    tree = forest.where("parent is not null").select(F.least("node", "parent").alias("src"), F.greatest("node", "parent").alias("dst"))
    others = pairs.join(tree, ["src", "dst"], "left_anti").withColumn("mark", F.xxhash64("src", "dst"))
    marks = others.select(F.explode(F.array("src", "dst")).alias("node"), "mark").groupBy("node").agg(F.bit_xor("mark").alias("mark"))
    sums = forest.join(marks, "node", "left").select("node", F.col("parent").alias("above"), F.coalesce("mark", F.lit(0)).alias("mark"), F.lit(1).cast("long").alias("size"))
    sums = sums.checkpoint()
    # ``mark`` and ``size`` cover the nodes less than 2**k steps below; ``above`` is the node 2**k steps up.
    while not sums.where("above is not null").isEmpty():
        below = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.bit_xor("mark").alias("more"), F.sum("size").alias("further"))
        up = sums.select(F.col("node").alias("above"), F.col("above").alias("next"))
        sums = sums.join(below, "node", "left").join(up, "above", "left").select(
            "node",
            F.col("next").alias("above"),
            F.col("mark").bitwiseXOR(F.coalesce("more", F.lit(0))).alias("mark"),
            (F.col("size") + F.coalesce("further", F.lit(0))).alias("size"),
        ).checkpoint()
    whole = sums.select(F.col("node").alias("root"), F.col("size").alias("whole"))
    cut = forest.where("parent is not null").join(sums.where("mark = 0").select("node", "size"), "node").join(whole, "root")
    return cut.select(
        F.least("node", "parent").alias("src"), F.greatest("node", "parent").alias("dst"), F.least(F.col("size"), F.col("whole") - F.col("size")).alias("cut_off")
    )
