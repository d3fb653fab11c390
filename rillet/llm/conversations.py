"""The prefix trie of conversations: which openings are shared, and how many words sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import ship_package, stored
from rillet.llm.subtrees import TASK_NODES, subtree_sums
from rillet.operators.ordered import Agg, ordered_scan

#: A word of a turn: anything but white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids that are joined to one text before a node's digest is computed span at most so many numbers.
ID_SPAN = 1 << 16
#: The turn number of turns without one, which come first.
FIRST = -(1 << 63)


def turn_prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """For each turn: ``conv``, ``depth`` (its place from 1), ``words`` and two numbers that name the turns up to it.

    The numbers are running sums of hashes that depend on a turn's place, role
    and text, so that a very long conversation is summed in parts.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in (role_col, text_col))
    rows = turns.where(turns[conv_col].isNotNull()).select(
        turns[conv_col].cast("long").alias("conv"),
        F.coalesce(turns[turn_col].cast("long"), F.lit(FIRST)).alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    placed = ordered_scan(rows, ["conv"], ["turn", "a", "b"], {"depth": Agg("count", F.lit(1))})
    sums = {name: Agg("sum", F.xxhash64(*cols).cast("decimal(20,0)")) for name, cols in (("x", ("depth", "a", "b")), ("y", ("b", "a", "depth")))}
    return ordered_scan(placed, ["conv"], ["depth"], sums).select("conv", "depth", "words", "x", "y")


def joined_ids(ends: DataFrame) -> DataFrame:
    """For each node, the digest of the ids in ``member``, rising and joined by commas.

    Ids are first joined in stretches, each by its own task; a node's texts are
    then digested one after the other, so no task holds all ids of a node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv, depth, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (conv, depth) != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv, depth), hashlib.sha256()
                else:
                    running.update(b",")
                running.update(text.encode())
            yield batch_of(done)
        if node:
            yield batch_of([(*node, running.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["conv", "depth", "ends_sha256"])

    ship_package()
    stretch = F.floor(F.col("member") / ID_SPAN)
    texts = ends.groupBy("conv", "depth", stretch.alias("stretch")).agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))
    dealt = texts.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "stretch").select("conv", "depth", "ids")
    return dealt.mapInArrow(digest, "conv long, depth long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """The trie of all conversations' turns, one row per node.

    A node stands for a sequence of turns (role and text) with which at least
    one conversation starts; the root, at depth 0, for the empty one.  Columns:

    * ``conv_id`` (smallest conversation that starts so) and ``depth`` name a
      node, ``parent_conv_id`` and ``depth`` - 1 its parent; null for the root
    * ``n_convs``: conversations that start so; ``n_children``; ``n_leaves``:
      childless nodes in the subtree, the node included
    * ``saved_tokens``: words that need not be stored or computed again if every
      shared turn in the subtree is kept once
    * ``ends_sha256``: digest of the conversations that end here, by number

    Turns go by number, those without one first; equal numbers by a hash of the
    content.  Null roles and texts count as empty.  Conversation ids are whole
    numbers; rows without one belong to no conversation.  ``conversations`` may
    list further ids, which have no turns and end at the root.  Without any
    conversation there is no node.  Repeated rows are turns of their own; other
    columns are ignored.

    Texts are hashed where they are read and never exchanged.
    """
    steps = stored(turn_prefixes(turns, conv_col, turn_col, role_col, text_col), "turns")
    lengths = steps.groupBy("conv").agg(F.max("depth").alias("length"))
    if conversations is not None:
        ids = conversations.select(conversations[conv_col].cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        lengths = ids.join(lengths, "conv", "full").select("conv", F.coalesce("length", F.lit(0)).alias("length"))
    lengths = stored(lengths, "conversations")
    first, n_convs, mass = lengths.agg(F.min("conv"), F.count("*"), F.sum(F.col("length") + 1)).first()
    spark = turns.sparkSession

    # What all conversations through a node tell about it.
    shared = steps.join(lengths, "conv").groupBy("depth", "x", "y").agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("mass")
    )
    shared = stored(shared, "prefixes")
    passed = steps.join(shared.select("depth", "x", "y", "node"), ["depth", "x", "y"]).select("conv", "depth", "node")
    passed = stored(passed.union(lengths.select("conv", F.lit(0).cast("long"), F.lit(first).cast("long"))), "passed-nodes")
    before = passed.select("conv", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    paths = stored(passed.join(before, ["conv", "depth"], "left"), "paths")

    root = spark.createDataFrame([(first, 0, n_convs, 0, mass)] if n_convs else [], "node long, depth long, n_convs long, words long, mass long")
    nodes = shared.select("node", "depth", "n_convs", "words", "mass").union(root)
    # A node's smallest conversation also tells its parent.
    nodes = nodes.withColumnRenamed("node", "conv").join(paths.where("conv = node OR depth = 0").select("conv", "depth", "parent"), ["conv", "depth"])
    children = paths.where("conv = node AND depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        nodes.join(children, ["conv", "depth"], "left").select(
            "conv", "depth", "parent", "n_convs", "mass", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "nodes",
    )
    sums = subtree_sums(nodes.select("conv", "depth", "parent", "mass", "n_leaves", "saved_tokens"), paths, ["n_leaves", "saved_tokens"], task_nodes)
    ends = paths.join(lengths.withColumnRenamed("length", "depth"), ["conv", "depth"]).select(F.col("node").alias("conv"), "depth", F.col("conv").alias("member"))
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(sums, ["conv", "depth"])
        .join(joined_ids(ends), ["conv", "depth"], "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
