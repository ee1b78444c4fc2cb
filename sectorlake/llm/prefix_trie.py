"""Conversations that begin alike, as a trie with totals over its subtrees.

A node of depth d stands for all conversations that share their first d turns.  Totals
over subtrees come from parallel tree contraction: each round joins chains of nodes
with one child into one link, by doubling, and then takes off all leaves, adding what
they hold to their parents.  That leaves at most half of the nodes, so the number of
rounds follows the logarithm of the tree's size, however deep it is.  Going back through
the rounds gives each node of a chain its own total.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.spread import in_order, joined_by_hot_key
from sectorlake.llm.storage import Scratch

# A sequence of turns is known by the value of a polynomial with their hashes as
# coefficients, modulo a prime; 0 is the root.
PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
ROOT = bytes(16)


def _number(node: bytes) -> int:
    return int.from_bytes(node, "big")


def _node(number: int) -> bytes:
    return number.to_bytes(16, "big")


def _chained(turns: DataFrame) -> DataFrame:
    """Follow each conversation from node to node, as far as it lies in one partition."""
    columns = "conv_id long, part int, place long, node binary, parent binary, size long"

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, place, number, node = None, 0, 0, ROOT
        for batch in batches:
            ids, ones, twos = (batch.column(x).to_pylist() for x in ("conv_id", "one", "two"))
            places, nodes, parents = [], [], []
            for i, one, two in zip(ids, ones, twos, strict=True):
                if i != conversation:
                    conversation, place, number, node = i, 0, 0, ROOT
                parents.append(node)
                place += 1
                number = (number * BASE + ((one & (1 << 64) - 1) << 64 | two & (1 << 64) - 1) + 1) % PRIME
                node = _node(number)
                places.append(place)
                nodes.append(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("part"), pa.array(places, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch.column("size")],
                ["conv_id", "part", "place", "node", "parent", "size"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
        F.octet_length(text).cast("long").alias("size"))
    return in_order(coded, "conv_id", "turn").mapInArrow(follow, columns)


def paths(scratch: Scratch, turns: DataFrame) -> DataFrame:
    """The node that each conversation reaches with each turn (conv_id, depth, node, parent, size).

    Conversations that go on in another partition are carried over: their number is at
    most that of the partitions.
    """
    local = scratch.table(_chained(turns), "paths")
    parts = local.groupBy("conv_id", "part").agg(F.max("place").alias("places"), F.max_by("node", "place").alias("node"))
    cut = (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "places", "node"))).alias("parts"))
           .where("size(parts) > 1"))
    carried = []
    for row in cut.toLocalIterator():
        before, number = 0, 0
        for part in row.parts:
            if before:
                carried.append((row.conv_id, part.part, before, _node(number)))
            before += part.places
            number = (number * pow(BASE, part.places, PRIME) + _number(part.node)) % PRIME

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            moved = [(_number(x) * pow(BASE, place - 1, PRIME) % PRIME, _number(node), _number(parent))
                     for x, place, node, parent in zip(rows["start"], rows["place"], rows["node"], rows["parent"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([a + b for a, b in zip(rows["before"], rows["place"], strict=True)], pa.int64()),
                 pa.array([_node((x * BASE + node) % PRIME) for x, node, _ in moved], pa.binary()),
                 pa.array([_node((x + parent) % PRIME) for x, _, parent in moved], pa.binary()), batch.column("size")],
                ["conv_id", "depth", "node", "parent", "size"])

    starts = scratch.spark.createDataFrame(carried, "conv_id long, part int, before long, start binary")
    joined = local.join(F.broadcast(starts), ["conv_id", "part"], "left")
    return joined.where("before is null").select("conv_id", F.col("place").alias("depth"), "node", "parent", "size").union(
        joined.where("before is not null").mapInArrow(move, "conv_id long, depth long, node binary, parent binary, size long"))


def _chains(scratch: Scratch, marked: DataFrame, values: list[str], name: str) -> DataFrame | None:
    """For each inner node with one child: the node at the chain's end, and the sums on the way.

    Links double in length each time, so a chain takes as many joins as the logarithm of its length.
    """
    inner = "(kids = 1 and parent is not null)"
    child = marked.selectExpr("node as end", f"coalesce({inner}, false) as open", *(f"edge_{x} as below_{x}" for x in values))
    links = scratch.table(marked.where(inner).withColumnRenamed("child", "end").join(child, "end").selectExpr(
        "node", "parent", "end", "open", "1L as steps", *(f"edge_{x}" for x in values),
        *(f"{x} + below_{x} as {x}" for x in values)), f"{name}-1")
    if links.isEmpty():
        return None
    done, turn = [links.where("not open")], 1
    while not (going := links.where("open")).isEmpty():
        turn += 1
        known = reduce(DataFrame.union, [*done, going]).selectExpr(
            "node as end", "end as next", "open as next_open", "steps as more", *(f"{x} as more_{x}" for x in values))
        links = scratch.table(going.join(known, "end").selectExpr(
            "node", "parent", "next as end", "next_open as open", "steps + more as steps",
            *(f"edge_{x}" for x in values), *(f"{x} + more_{x} as {x}" for x in values)), f"{name}-{turn}")
        done.append(links.where("not open"))
    return reduce(DataFrame.union, done)


def subtree_totals(scratch: Scratch, tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node (node, parent, values); the root has no parent.

    ``edge_<value>`` is what a node's parent gets on top of the node's own total, for
    the chain that lay between them.
    """
    nodes = tree.select("node", "parent", *values, *(F.lit(0).cast("long").alias(f"edge_{x}") for x in values))
    rounds = []
    while not nodes.isEmpty():
        name = f"round-{len(rounds) + 1}"
        kids = (nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("kids"), F.max("node").alias("child")))
        marked = scratch.table(nodes.join(kids, "node", "left"), f"{name}-marked")
        chains = _chains(scratch, marked, values, f"{name}-chains")
        rest = marked.where("kids is null or kids > 1 or parent is null").drop("child")
        if chains is not None:
            tops = chains.groupBy(F.col("end").alias("node")).agg(F.max_by(F.struct(
                "parent", *((F.col(f"edge_{x}") + F.col(x)).alias(f"edge_{x}") for x in values)), "steps").alias("top"))
            rest = rest.join(tops, "node", "left").select("node", "kids", *values, *(
                F.when(F.col("top").isNull(), F.col(x)).otherwise(F.col(f"top.{x}")).alias(x)
                for x in ("parent", *(f"edge_{x}" for x in values))))
        rest = scratch.table(rest, f"{name}-rest")
        leaves = rest.where("kids is null")
        gains = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.col(x) + F.col(f"edge_{x}")).alias(f"gain_{x}") for x in values))
        nodes = scratch.table(rest.where("kids is not null").join(gains, "node", "left").selectExpr(
            "node", "parent", *(f"{x} + coalesce(gain_{x}, 0) as {x}" for x in values),
            *(f"edge_{x}" for x in values)), f"{name}-nodes")
        rounds.append((leaves.select("node", *values), chains))
    totals = None
    for number, (leaves, chains) in reversed(list(enumerate(rounds, 1))):
        totals = leaves if totals is None else totals.union(leaves)
        if chains is not None:
            ends = totals.selectExpr("node as end", *(f"{x} as end_{x}" for x in values))
            inside = joined_by_hot_key(chains, ends, "end", "node")
            totals = scratch.table(totals.union(inside.selectExpr("node", *(f"{x} + end_{x} as {x}" for x in values))),
                                   f"totals-{number}")
    return totals if totals is not None else tree.select("node", *values)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations (conv_id, turn, role, text), and where each one ends.

    The first table has a row per node: conv_id, the lowest id among its conversations;
    depth; parent_conv_id; n_convs; n_children; n_leaves, nodes without a child in its
    subtree; and saved_tokens, the bytes of text that sharing each node's last turn saves,
    over the subtree.  The second has a row per conversation (node, conv_id).

    Turns go by ``turn``, null first, of any type that has an order; equal ones keep the
    table's order, and repeated rows are turns of their own.  A null role or text is empty.
    ``conversations`` (conv_id) may name further ones, without a turn.  Rows without a
    conv_id belong to no conversation.  No conversations give no nodes.
    """
    scratch = Scratch(spark, "prefix-trie")
    steps = scratch.table(paths(scratch, turns), "steps")
    ids = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        ids = named.join(ids, "conv_id", "full").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    ends = scratch.table(ids.select("node", "conv_id"), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    found = root.union(steps.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.max("size").alias("size")).select(root.columns))
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = scratch.table(found.join(children, "node", "left").selectExpr(
        "node", "parent", "depth", "conv_id", "n_convs", "coalesce(n_children, 0L) as n_children",
        "(n_convs - 1) * size as saved_tokens", "if(n_children is null, 1L, 0L) as n_leaves"), "tree")
    totals = subtree_totals(scratch, tree, ["saved_tokens", "n_leaves"])
    parents = tree.selectExpr("node as parent", "conv_id as parent_conv_id")
    nodes = (joined_by_hot_key(tree.drop("saved_tokens", "n_leaves"), parents, "parent", "node").join(totals, "node")
             .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return nodes, ends
