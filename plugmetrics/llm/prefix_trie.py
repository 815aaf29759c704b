"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations that start with the same turns share a path from the root. Every node
gets totals over its subtree. Adding these up level by level would take as many steps
as the longest conversation has turns, so the forest of parent edges is cut at
centroids instead. The centroid of a component is its deepest node that still has more
than half of the component's weight below it. A node's weight is the number of
conversations that hold it, so the weight below a node is known from its members alone,
and the nodes with more than half of it are exactly the path from the centroid up to the
component's top. Each round, in all components at once, the centroid's total is added
along this path, and the component falls apart into pieces of at most half its weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that one task orders, and conversation ids that one text lists.
TURN_SPAN = 1024
ID_SPAN = 4096
#: Components are large, and fewer than this, if they have more than one node in so many.
MOST_LARGE = 10_000
NODE = ["conv_id", "depth"]
TOP = ["top_id", "top_depth"]
_WORDS = r"[^\x20\x09-\x0D]+"


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, n_turns, role, text`` with positions from 1 by ``turn``, nulls first.

    Turns with one number are ordered by role and text; null roles and texts are empty,
    rows without ``conv_id`` are left out. A conversation of any length is dealt to tasks
    by spans of turn numbers.
    """
    span = F.coalesce(F.floor(F.col("turn") / TURN_SPAN), F.lit(-(1 << 62)))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        span.alias("span"),
    )
    whole = Window.partitionBy("conv_id")
    sizes = rows.groupBy("conv_id", "span").count()
    before = F.sum("count").over(whole.orderBy("span")) - F.col("count")
    sizes = sizes.select("conv_id", "span", before.alias("before"), F.sum("count").over(whole).alias("n_turns"))
    place = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    return (
        rows.withColumn("place", place)
        .join(sizes, ["conv_id", "span"])
        .select("conv_id", (F.col("before") + F.col("place")).alias("position"), "n_turns", "role", "text")
    )


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, depth, n_turns, words`` and the hashes ``name`` and ``above`` of the turns up to, and before, every turn.

    A name is the exclusive or of hashes of the turns with their positions, so that it
    can be put together from parts of a long conversation.
    """
    names = ("a", "b")
    rows = number_turns(turns).select(
        "conv_id",
        F.col("position").alias("depth"),
        "n_turns",
        F.regexp_count("text", F.lit(_WORDS)).cast("long").alias("words"),
        *(F.xxhash64(F.lit(name), "position", "role", "text").alias(name) for name in names),
        F.floor(F.col("position") / TURN_SPAN).alias("span"),
    )
    sums = rows.groupBy("conv_id", "span").agg(*(F.bit_xor(name).alias(f"{name}_all") for name in names))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "conv_id", "span", *(F.coalesce(F.bit_xor(f"{name}_all").over(earlier), F.lit(0)).alias(f"{name}_all") for name in names)
    )
    upto = Window.partitionBy("conv_id", "span").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *(F.bit_xor(name).over(upto).alias(f"{name}_here") for name in names)).join(sums, ["conv_id", "span"])
    full = [F.col(f"{name}_here").bitwiseXOR(F.col(f"{name}_all")) for name in names]
    named = rows.select(
        "conv_id",
        "depth",
        "n_turns",
        "words",
        F.struct(*(c.alias(name) for c, name in zip(full, names, strict=True))).alias("name"),
        F.struct(*(c.bitwiseXOR(F.col(name)).alias(name) for c, name in zip(full, names, strict=True))).alias("above"),
    )
    lengths = rows.groupBy("conv_id").agg(F.first("n_turns").alias("n_turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        lengths = ids.join(lengths, "conv_id", "full").select("conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"))
    none = F.struct(*(F.lit(0).cast("long").alias(name) for name in names))
    roots = lengths.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "n_turns", F.lit(0).cast("long").alias("words"), none.alias("name"), none.alias("above")
    )
    return named.unionByName(roots)


def _cut_components(nodes: DataFrame, passed: DataFrame, values: list[str], least: float, spread: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Take the centroid out of every component of more than ``least`` nodes, and mark it ``is_cut``.

    ``spread`` is applied to tables with one row for each of these components.
    """
    halves = nodes.groupBy(*TOP).agg((F.max("weight") / 2).alias("half"), F.count("*").alias("members")).filter(F.col("members") > least)
    centroids = (
        nodes.join(spread(halves), TOP)
        .filter("weight > half")
        .groupBy(*TOP, "half")
        .agg(F.max_by("conv_id", "depth").alias("cut_id"), F.max("depth").alias("cut_depth"), F.min("weight").alias("cut_weight"))
    )
    is_cut = (F.col("conv_id") == F.col("cut_id")) & (F.col("depth") == F.col("cut_depth"))
    # A node lies below the centroid if its path comes from there at the next depth.
    moves = (F.col("depth") > F.col("cut_depth")) & (F.col("above_id") == F.col("cut_id"))
    placed = (
        nodes.join(spread(centroids), TOP, "left")
        .withColumn("next_depth", F.col("cut_depth") + 1)
        .join(passed, ["conv_id", "next_depth"], "left")
        .select("*", *(F.coalesce(c, F.lit(False)).alias(name) for c, name in ((is_cut, "is_cut"), (moves, "moves"))))
        .checkpoint()
    )
    totals = placed.filter("is_cut or moves").groupBy(*TOP).agg(*(F.sum(v).alias(f"{v}_total") for v in values))
    on_path = ~F.col("is_cut") & ~F.col("moves") & (F.col("weight") > F.col("half"))
    return (
        placed.join(spread(totals), TOP, "left")
        .select(
            *NODE,
            F.when(F.col("moves"), F.col("next_id")).otherwise(F.col("top_id")).alias("top_id"),
            F.when(F.col("moves"), F.col("next_depth")).otherwise(F.col("top_depth")).alias("top_depth"),
            (F.col("weight") - F.when(on_path, F.col("cut_weight")).otherwise(0)).alias("weight"),
            *values,
            *((F.col(f"{v}_below") + F.when(on_path | F.col("is_cut"), F.col(f"{v}_total")).otherwise(0)).alias(f"{v}_below") for v in values),
            "is_cut",
        )
        .checkpoint()
    )


def subtree_sums(nodes: DataFrame, ancestors: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id, depth`` and the sums of ``values`` over the subtree of every node of a forest.

    ``nodes`` has ``conv_id, depth``, the position of the node's tree top in ``top_id,
    top_depth``, its ``weight`` (everything below it included) and ``values``;
    ``ancestors`` has the node ``ancestor_id, depth`` that ``conv_id`` passes at every
    depth, and that node's parent ``above_id``. Rounds grow with the logarithm of the
    largest weight. Needs a checkpoint folder.

    Components with more than one node in ``MOST_LARGE`` are cut first. There are fewer
    than ``MOST_LARGE`` of them, so their rows are sent to every task instead of bringing a
    component into one. The others are too small to fill a task.
    """
    done = []
    passed = ancestors.select("conv_id", F.col("depth").alias("next_depth"), F.col("ancestor_id").alias("next_id"), "above_id")
    zeros = [F.lit(0).cast("long").alias(f"{v}_below") for v in values]
    open_nodes = nodes.select(*NODE, *TOP, "weight", *values, *zeros).checkpoint()
    for least, spread in ((open_nodes.count() / MOST_LARGE, F.broadcast), (0.0, lambda rows: rows)):
        while True:
            step = _cut_components(open_nodes, passed, values, least, spread)
            cut = step.filter("is_cut")
            if cut.isEmpty():
                break
            done.append(cut.select(*NODE, *(F.col(f"{v}_below").alias(v) for v in values)))
            open_nodes = step.filter("not is_cut").drop("is_cut")
    return reduce(DataFrame.unionByName, done) if done else nodes.select(*NODE, *values)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas; rows come ordered by node and place."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], names=[*NODE, "ends_sha256"])

    for batch in batches:
        for conv_id, depth, ids in zip(*(batch[name].to_pylist() for name in (*NODE, "ids")), strict=True):
            if (conv_id, depth) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                yield finished()
            node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
    if node:
        yield finished()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``, read as :func:`number_turns` says.
    ``conversations`` may name more ids, which have no turns. A node is known by its
    smallest conversation ``conv_id`` and its ``depth`` in turns. It has its parent's
    ``parent_conv_id`` (null for the root), the number of conversations that start with it
    (``n_convs``), of its children (``n_children``) and of the childless nodes in its
    subtree (``n_leaves``). ``saved_tokens`` are the words that need not be read again in
    its subtree, as each node's last turn is shared by ``n_convs``. ``ends_sha256`` hashes
    the ids of conversations that end at the node, in ascending order and joined by
    commas. Without any conversation there are no rows. Needs a checkpoint folder.
    """
    prefixes = _prefixes(turns, conversations).checkpoint()
    nodes = prefixes.groupBy("depth", "name").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("words").alias("words"),
        F.min("above").alias("above"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"),
    )
    nodes = nodes.checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "above"], "left").drop("above").checkpoint()
    root = nodes.filter("depth = 0").first()
    # One name may belong to very many rows; adaptive execution splits such a key.
    names = nodes.select("depth", "name", F.col("conv_id").alias("ancestor_id"), F.col("parent_conv_id").alias("above_id"))
    ancestors = prefixes.select("conv_id", "depth", "n_turns", "name").join(names, ["depth", "name"]).drop("name").checkpoint()
    children = (
        nodes.filter("depth > 0")
        .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    nodes = nodes.join(children, NODE, "left").select(
        *NODE,
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        "weight",
        F.lit(root and root["conv_id"]).cast("long").alias("top_id"),
        F.lit(0).cast("long").alias("top_depth"),
    )
    nodes = nodes.checkpoint()
    sums = subtree_sums(nodes, ancestors, ["n_leaves", "saved_tokens"])
    listed = (
        ancestors.filter("depth = n_turns")
        .groupBy(F.col("ancestor_id"), "depth", F.floor(F.col("conv_id") / ID_SPAN).alias("place"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .withColumnRenamed("ancestor_id", "conv_id")
    )
    ends = listed.repartition(*NODE).sortWithinPartitions(*NODE, "place").select(*NODE, "ids")
    ends = ends.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    return (
        nodes.drop("n_leaves", "saved_tokens", "weight", *TOP)
        .join(sums, NODE)
        .join(ends, NODE, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    )
