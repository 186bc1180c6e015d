"""Prefix trie of conversations: which openings they share, and how many tokens sharing them saves.

Identical conversations are collapsed into one weighted sequence with the
list of those that end there.  Sequences that are proper prefixes of others
drop out by an anti-join, which leaves the trie's leaves.  Every node then
comes from one aggregation over the weighted sequences' prefixes.

A prefix is named by the exclusive or of its turns' position-keyed hashes
(twice 64 bits), so prefixes of all lengths come from one running window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Binary digits of the range of ids whose members are listed in one row.
RANGE_BITS = 12
NODE = ["depth", "a", "b"]


def _prefixes(turns: DataFrame, order_by: list[str]) -> DataFrame:
    """Rows (conv_id, depth, a, b, words): every non-empty prefix and the words of its last turn."""
    in_order = Window.partitionBy("conv_id").orderBy(*[F.asc_nulls_first(c) for c in order_by], "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.withColumn("depth", F.row_number().over(in_order)).select(
        "conv_id", "depth", F.xxhash64(F.lit(1), "depth", "role", "text").alias("a"),
        F.xxhash64(F.lit(2), "depth", "role", "text").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    return numbered.select("conv_id", "depth", F.bit_xor("a").over(so_far).alias("a"),
                           F.bit_xor("b").over(so_far).alias("b"), "words")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each sequence's member list; its parts arrive in order, so only one is held at a time."""
    current, digest, done = None, None, []

    def rows():
        columns = zip(*done)
        types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])

    for batch in batches:
        for *node, part in zip(*[batch.column(i).to_pylist() for i in (0, 1, 2, 4)]):
            if node == current:
                digest.update(b"," + part.encode())
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(part.encode())
        if done:
            yield rows()
            done = []
    if current:
        done.append((*current, digest.hexdigest()))
        yield rows()


def _end_digests(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node."""
    listed = (whole.groupBy(*NODE, F.shiftright("conv_id", RANGE_BITS).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("part")))
    return (listed.repartition(*NODE).sortWithinPartitions(*NODE, "range")
            .mapInArrow(_list_digests, "depth int, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, order_by: tuple[str, ...] = ("turn",),
                id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Build the trie of all conversations; a node is a distinct sequence of first turns (role and text).

    Returns one row per node: conv_id (smallest member; members are the
    conversations that start with the node), depth (turns; the root has
    none), parent_conv_id (the parent's conv_id, null for the root), n_convs
    (members), n_children, n_leaves (childless nodes from here down),
    saved_tokens (words not repeated when members share the turns from here
    down) and ends_sha256 (digest of the ids that end here, ascending and
    comma-joined).

    `conversations` names conversations by id, which adds those without
    turns; they belong to the root.  Turns are ordered by `order_by`, nulls
    first, then by role and text; repeated rows are repeated turns.  Null
    roles and texts count as empty, rows without an id are left out, and
    without conversations there are no nodes.
    """
    turns = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order_by)],
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    prefixes = materialize(_prefixes(turns, [f"order_{i}" for i in range(len(order_by))]), "prefixes")

    whole = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("a", "depth").alias("a"),
                                            F.max_by("b", "depth").alias("b"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv_id")).dropna().distinct()
        whole = ids.join(whole, "conv_id", "full").select(
            "conv_id", *[F.coalesce(c, F.lit(0)).cast(whole.schema[c].dataType).alias(c) for c in NODE])
    whole = materialize(whole, "conversation-sequences")
    sequences = materialize(whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("first")),
                            "distinct-sequences")

    named = sequences.select(F.col("first").alias("conv_id"), "weight", F.col("depth").alias("length"))
    root = named.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"),
                        F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("words"), "weight", "length")
    upward = Window.partitionBy("conv_id").orderBy("depth")
    paths = materialize(
        prefixes.join(named, "conv_id").unionByName(root)
        .withColumn("parent", F.lag(F.struct(*NODE)).over(upward)), "paths")
    leaves = sequences.join(paths.filter("depth < length").select(*NODE).distinct(), NODE, "left_anti").select(
        F.col("first").alias("conv_id"), F.lit(1).alias("leaf"))
    nodes = materialize(
        paths.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
            F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.min("parent").alias("parent")), "nodes")

    # A node's words count once for each member but one.  Each node belongs to the path of its smallest
    # member; along a path such nodes are the last ones, so both sums run over the ends of paths.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"))
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (paths.join(owned, "conv_id", "left")
             .withColumn("told", F.col("weight") * F.sum("words").over(down))
             .withColumn("kept", F.sum(F.when(F.col("depth") >= F.col("owned_from"), F.col("words")).otherwise(0)).over(down))
             .groupBy(*NODE).agg((F.sum("told") - F.sum("kept")).alias("saved_tokens")))
    children = nodes.filter("parent is not null").select("parent.*").groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, NODE).join(children, NODE, "left").join(_end_digests(whole), NODE, "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
