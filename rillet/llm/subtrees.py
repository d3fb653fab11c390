"""Sums over the subtrees of a very large trie by centroid decomposition.

A path may hold a third of all nodes, so adding children to their parents level
by level would take as many steps as the trie is deep.  Here a component is cut
at its centroid, the node below which more than half of it lies while no child
has that much.  What lies at and below the centroid is added up once, and the
total goes to every node between the centroid and the component's top.  The
parts are cut again until each fits into a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import ship_package, stored

#: Nodes of a component that one task adds up.
TASK_NODES = 20_000


def component_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Subtree sums inside components that fit into a task each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, waiting = None, {}
        for batch in batches:
            tops, convs, depths, parents, *own = (c.to_pylist() for c in batch.columns)
            sums = []
            # Children come before their parent.
            for top, conv, depth, parent, *value in zip(tops, convs, depths, parents, *own):
                if top != component:
                    component, waiting = top, {}
                total = [a + b for a, b in zip(value, waiting.pop((conv, depth), value_zero))]
                above = waiting.get((parent, depth - 1), value_zero)
                waiting[parent, depth - 1] = [a + b for a, b in zip(total, above)]
                sums.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), *(pa.array(c, pa.int64()) for c in zip(*sums))], ["conv", "depth", *values])

    value_zero = [0] * len(values)
    ship_package()
    dealt = nodes.select("top", "conv", "depth", "parent", *values).repartition("top").sortWithinPartitions("top", F.col("depth").desc())
    return dealt.mapInArrow(add_up, "conv long, depth long, " + ", ".join(f"{v} long" for v in values))


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: Sequence[str], task_nodes: int = TASK_NODES) -> DataFrame:
    """The sum of each of ``values`` over each node's subtree, the node included.

    A node is named by ``conv``, the smallest conversation that passes it, and
    ``depth``.  ``nodes`` also has ``parent`` (the parent's ``conv``; null for the
    root, which is the only node of depth 0) and ``mass``, any positive number of
    which a node has at least as much as its children together, and more.
    ``paths`` has for each conversation and depth from 0 the ``node`` (its
    ``conv``) that it passes and that node's ``parent``.

    Returns ``conv``, ``depth`` and the sums.  Each round halves the components
    of more than ``task_nodes`` nodes; all others leave the loop.
    """
    added = [F.sum(v).alias(v) for v in values]
    whole, passed = [], []
    # A component is named by its top; all nodes start in that of the root.
    left = nodes.withColumn("top", F.struct(F.lit(None).cast("long").alias("conv"), F.lit(0).cast("long").alias("depth")))
    while True:
        sizes = left.groupBy("top").agg(F.count("*").alias("n"), F.max("mass").alias("total"))
        sized = left.join(sizes, "top")
        whole.append(sized.where(F.col("n") <= task_nodes).select("top", "conv", "depth", "parent", *values))
        large = sized.where(F.col("n") > task_nodes)
        # The nodes with more than half of a component's mass lie on one path; the centroid is its end.
        centres = stored(
            large.where("2 * mass > total").groupBy("top").agg(F.max_by(F.struct("conv", "depth", "mass"), "depth").alias("centre")), "centroids"
        )
        if centres.isEmpty():
            break
        above = centres.join(paths, (paths["conv"] == F.col("centre.conv")) & paths["depth"].between(F.col("top.depth"), F.col("centre.depth"))).select(
            F.col("node").alias("conv"), "depth", F.lit(True).alias("above")
        )
        # Where the way from the top to a node leaves the centroid, if it passes it.
        ways = paths.select(F.col("conv"), F.col("depth").alias("way"), F.col("node").alias("child"), F.col("parent").alias("from"))
        cut = (
            large.join(centres, "top")
            .join(above, ["conv", "depth"], "left")
            .withColumn("way", F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1).otherwise(-1))
            .join(ways, ["conv", "way"], "left")
            .withColumn("below", F.coalesce(F.col("from") == F.col("centre.conv"), F.lit(False)))
            .withColumn("is_centre", F.coalesce("above", F.lit(False)) & (F.col("depth") == F.col("centre.depth")))
        )
        cut = stored(
            cut.select(
                "conv", "depth", "parent", *values, "is_centre", "below", F.coalesce("above", F.lit(False)).alias("above"), F.col("top").alias("old_top"),
                F.when(F.col("above"), F.col("mass") - F.col("centre.mass")).otherwise(F.col("mass")).alias("mass"),
                F.when(F.col("below"), F.struct(F.col("child").alias("conv"), F.col("way").alias("depth"))).otherwise(F.col("top")).alias("top"),
            ),
            "components",
        )
        totals = cut.where("below OR is_centre").groupBy("old_top").agg(*added)
        passed.append(cut.where("above").select("old_top", "conv", "depth").join(totals, "old_top").select("conv", "depth", *values))
        left = cut.where("NOT is_centre").select("conv", "depth", "parent", *values, "mass", "top")
    parts = [component_sums(reduce(DataFrame.union, whole), values), *passed]
    return reduce(DataFrame.union, parts).groupBy("conv", "depth").agg(*added)
