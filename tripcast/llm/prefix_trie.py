"""The prefix trie of conversations: which ones begin alike, and what sharing saves.

A node is a distinct sequence of first turns.  Every turn gets a hash of its place,
role and text, and a node's key is what the hashes of its turns add up to by XOR.
Such sums can be carried over pieces of a conversation, so a very long one is dealt
to many tasks.

Totals over subtrees come from bands of levels.  Within a band each node is repeated
for its ancestors there, at most ``height`` times.  The first nodes of all bands form
a trie of their own that is ``height`` times lower; it is summed up in the same way,
and each of them then hands its total to the nodes above it in the next band up.
A trie of depth d takes about log(d) / log(height) rounds.

Edge cases: turns without a number come first; turns with the same number follow each
other by role and a hash of the text, and repeated rows are turns of their own.  A null
role or text is an empty one.  Turns without a ``conv_id`` belong to no conversation
and are left out.  No conversations give no nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.groups import settled

PIECE = 1_024      # turn numbers, or levels, of a conversation that one task goes through
NODE = ["depth", "a", "b"]


@dataclass
class PrefixTrie:
    """``nodes``: one row per node, which ``conv_id`` (the smallest conversation that begins
    with it) and ``depth`` identify.  ``ends``: for each conversation, the node of all its turns."""

    nodes: DataFrame
    ends: DataFrame


def _before(pieces: DataFrame, value: Column) -> Column:
    """An aggregate over a conversation's earlier pieces."""
    return value.over(Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``depth``, the place of each turn in its conversation, from 1.

    Turns are ordered by ``turn``, missing numbers first, and then by ``ties``.
    """
    piece = F.coalesce(F.floor(F.col("turn") / PIECE).cast("long"), F.lit(-2**63))
    cut = turns.withColumn("piece", piece)
    sizes = cut.groupBy("conv_id", "piece").agg(F.count("*").alias("n"))
    earlier = sizes.select("conv_id", "piece", F.coalesce(_before(sizes, F.sum("n")), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(F.asc_nulls_first("turn"), *ties))
    return (cut.withColumn("place", place).join(earlier, ["conv_id", "piece"])
            .withColumn("depth", F.col("place") + F.col("earlier")).drop("piece", "place", "earlier"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn, the key of the node that it completes, as ``a`` and ``b``.

    ``own_a`` and ``own_b`` are the turn's part of the key, ``size`` its bytes of text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    small = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), F.octet_length(text).cast("long").alias("size"))
    hashed = settled(number_turns(small, "role", "x", "y").select(
        "conv_id", "depth", "size", F.floor(F.col("depth") / PIECE).alias("piece"),
        F.xxhash64("depth", "x", "y").alias("own_a"), F.xxhash64(F.lit(1), "depth", "x", "y").alias("own_b")))
    sums = hashed.groupBy("conv_id", "piece").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    earlier = sums.select("conv_id", "piece", *(F.coalesce(_before(sums, F.bit_xor(c)), F.lit(0)).alias(f"earlier_{c}") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.withColumns({c: F.bit_xor(f"own_{c}").over(so_far) for c in "ab"})
            .join(earlier, ["conv_id", "piece"])
            .select("conv_id", "depth", *(F.col(c).bitwiseXOR(F.col(f"earlier_{c}")).alias(c) for c in "ab"),
                    "own_a", "own_b", "size"))


def _subtree_sums(own: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Sum ``leaves`` and ``saved`` of each node over all nodes below it and itself.

    ``own`` has a row per node with the conversation that stands for it, ``paths`` the
    nodes of every conversation.
    """
    band = F.floor(F.col("depth") / height)
    ancestors = paths.groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct(*NODE)).alias("path"))

    def spread(nodes: DataFrame) -> DataFrame:
        """Repeat each node for the nodes of its conversation in ``band``, down to itself."""
        above = F.filter("path", lambda x: x["depth"] <= F.col("depth"))
        return (nodes.join(ancestors, ["conv_id", "band"])
                .select("conv_id", F.col("depth").alias("from_depth"), "leaves", "saved", F.explode(above).alias("node"))
                .select(F.when(F.col("from_depth") == F.col("node.depth"), F.col("conv_id")).alias("conv_id"),
                        "node.*", "leaves", "saved"))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*NODE).agg(*(f(c).alias(c) for f, c in
                                         ((F.max, "conv_id"), (F.sum, "leaves"), (F.sum, "saved"))))

    within = summed(spread(own.withColumn("band", band)))
    if (own.agg(F.max("depth")).first()[0] or 0) < height:
        return within
    within = settled(within)
    first = F.col("depth") % height == 0
    lower = F.floor(F.col("depth") / height)
    totals = _subtree_sums(within.where(first).withColumn("depth", lower), paths.where(first).withColumn("depth", lower), height)
    handed = (totals.where("depth > 0").withColumn("band", F.col("depth") - 1)
              .withColumn("depth", F.col("depth") * height))
    return summed(within.select("conv_id", *NODE, "leaves", "saved").unionByName(spread(handed)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 16) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name conversations (``conv_id``) that have no turns; they end
    at the root.  Nodes have ``conv_id``, ``depth``, ``parent_conv_id`` (null at the
    root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (childless nodes from here down) and ``saved_bytes``: text that needn't be
    processed again if each node from here down is processed once.  ``ends`` has
    ``conv_id``, and ``node_conv_id`` and ``depth`` of the node where it ends.
    """
    named = turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    ids = named.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    starts = ids.select("conv_id", *(zero.alias(c) for c in (*NODE, "own_a", "own_b", "size")))
    paths = settled(starts.unionByName(_prefixes(turns)))

    nodes = (paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
                                      *(F.min(f"own_{c}").alias(f"own_{c}") for c in "ab"))
             .withColumns({f"up_{c}": F.col(c).bitwiseXOR(F.col(f"own_{c}")) for c in "ab"}).drop("own_a", "own_b"))
    nodes = settled(nodes)
    above = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = settled(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    own = nodes.select("conv_id", *NODE, (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    totals = _subtree_sums(own, paths.select("conv_id", *NODE), height).select(
        *NODE, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    return PrefixTrie(
        nodes.join(totals, NODE).join(parents, ["depth", "up_a", "up_b"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
        last.join(nodes.select(*NODE, F.col("conv_id").alias("node_conv_id")), NODE)
        .select("conv_id", "node_conv_id", "depth"))
