"""Merkle manifest: one hash for a whole dataset, and a proof for every row.

Rows are leaves.  The leaves of a group, in order, form a tree in which up to eight
consecutive nodes have a common parent; the roots of all groups form one more such
tree.  A proof lists what lies beside the way from a leaf to the root, so that a row
can be checked against the root alone, without the rest of the dataset.

Blocks of consecutive leaves are hashed each by its own task.  Blocks then exchange
their roots as in a butterfly: in each round, eight neighbouring subtrees swap roots,
block by block, and every block hashes the common parent for itself.  After the last
round each block knows all that lies beside its way to the root.  Nothing has to be
sent down the tree again, and no task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 8
#: Levels of the tree inside one block of leaves, which one task hashes.
BLOCK_LEVELS = 4

#: Per level from the leaf up: the node's place in its run, and the other nodes' digests, joined.
PROOF = T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("siblings", T.StringType())]))

#: What documents are hashed by.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of some values, each led by its length in bytes; ``-`` stands for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    parent = lambda node, level: F.sha2(
        F.concat(
            F.substring(level["siblings"], F.lit(1), 64 * level["place"]),
            node,
            F.substring(level["siblings"], 64 * level["place"] + 1, F.length(level["siblings"])),
        ),
        256,
    )
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def _proved(row: T.DataType) -> T.StructType:
    """Columns of leaves with their proofs."""
    kinds = {"row": row, "leaf": T.StringType(), "proof": PROOF, "subroot": T.StringType(), "root": T.StringType()}
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[k : k + FANOUT]).encode()).hexdigest() for k in range(0, len(nodes), FANOUT)]


def _levels(leaves: list[str], blocks: int, most: int) -> list[list[str]]:
    """The nodes of a block, level by level; a block that is a whole tree may end earlier."""
    levels = [leaves]
    while len(levels) <= most and (blocks > 1 or len(levels[-1]) > 1):
        levels.append(_parents(levels[-1]))
    return levels


def _block_root(table: pa.Table, levels: int) -> pa.Table:
    table = table.sort_by("rank")
    root = _levels(table.column("leaf").to_pylist(), table.column("blocks")[0].as_py(), levels)[-1][0]
    return table.slice(0, 1).select(["tree", "block", "blocks"]).append_column("node", pa.array([root]))


def _inner_proofs(leaves: pa.Table, outer: pa.Table, block_levels: int) -> pa.Table:
    """Every leaf of a block with its whole proof."""
    leaves = leaves.sort_by("rank")
    above = outer.column("proof")[0].as_py()
    levels = _levels(leaves.column("leaf").to_pylist(), leaves.column("blocks")[0].as_py(), block_levels)
    proofs = []
    for at in range(len(leaves)):
        own = []
        for nodes in levels[:-1]:
            first = at - at % FANOUT
            own.append({"place": at - first, "siblings": "".join(nodes[first:at] + nodes[at + 1 : first + FANOUT])})
            at //= FANOUT
        proofs.append(own + above)
    kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
    found = leaves.select(["row", "leaf"]).append_column("proof", pa.array(proofs, kind))
    for name in ("subroot", "root"):
        found = found.append_column(name, pa.repeat(outer.column(name)[0], len(leaves)))
    return found


def _ranked(leaves: DataFrame, block: int) -> DataFrame:
    """``leaves`` (tree, position, leaf, row) with each one's block and the number of blocks of its tree.

    Ranks come from a range partitioning and the counts of its parts, so that a tree
    with most of the rows is spread over all tasks.
    """
    dealt = (
        leaves.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange("tree", "position", "leaf", "tie")
        .sortWithinPartitions("tree", "position", "leaf", "tie")
        .drop("tie")
        .withColumns({"place": F.monotonically_increasing_id(), "part": F.spark_partition_id()})
        .checkpoint()
    )
    parts = dealt.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.ceil(F.sum("count").over(tree) / block).alias("blocks"),
    )
    rank = F.col("place") + F.col("shift")
    return dealt.join(parts, ["tree", "part"]).select(
        "tree", (rank / block).cast("long").alias("block"), "blocks", rank.alias("rank"), "leaf", "row"
    )


def _exchange(blocks: DataFrame, most: int) -> DataFrame:
    """Blocks (tree, block, blocks, node) with their tree's root as ``node`` and their proofs up to it.

    In the round of a given width, block b meets those blocks of the seven subtrees
    next to its own that have b's place in them.  Where the last subtree is not full,
    its blocks stand in for the missing ones in turn.
    """
    state = blocks.withColumn("proof", F.array().cast(PROOF))
    width = 1
    while width < most:
        subtree, low = F.floor(F.col("block") / width), F.col("block") % width
        filled = F.least(F.lit(width).cast("long"), F.col("blocks") - subtree * width)
        runs = F.col("blocks") > width
        sent = state.withColumns(
            {
                "place": (subtree % FANOUT).cast("int"),
                "run": F.floor(subtree / FANOUT),
                "own": low,
                "to": F.explode(F.when(runs, F.sequence(low, F.lit(width - 1).cast("long"), filled)).otherwise(F.array(low))),
            }
        )
        met = F.array_sort(F.collect_list(F.struct("place", "node")).over(Window.partitionBy("tree", "run", "to")))
        joined = lambda nodes: F.array_join(F.transform(nodes, lambda n: n["node"]), "")
        others = F.filter("met", lambda n: n["place"] != F.col("place"))
        level = F.struct("place", joined(others).alias("siblings"))
        state = (
            sent.withColumn("met", met)
            .where("to = own")
            .select(
                "tree",
                "block",
                "blocks",
                F.when(runs, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("node")).alias("node"),
                F.when(runs, F.concat("proof", F.array(level))).otherwise(F.col("proof")).cast(PROOF).alias("proof"),
            )
        )
        width *= FANOUT
    return state


def _block_proofs(leaves: DataFrame, levels: int) -> DataFrame:
    """Per block of ranked leaves: its tree's root (``node``) and the block's proof up to it."""
    roots = leaves.select("tree", "block", "blocks", "rank", "leaf").groupBy("tree", "block").applyInArrow(
        lambda table: _block_root(table, levels), "tree string, block long, blocks long, node string"
    ).checkpoint()
    return _exchange(roots, roots.agg(F.max("blocks")).first()[0] or 0)


def merkle_proofs(
    rows: DataFrame, leaf: str, group: str, order: str, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Every row's ``leaf`` with its ``subroot``, the ``root``, and its ``proof``; ``row`` holds the other columns.

    Leaves of one ``group`` ascend by ``order`` (NULL first), then by digest; groups
    ascend bytewise, NULL first.  Repeated rows are leaves of their own.  A table
    without rows has no root.
    """
    others = [c for c in rows.columns if c != leaf]
    leaves = rows.select(
        # One text that sorts as the groups do.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("position"),
        F.col(leaf).alias("leaf"),
        F.struct(*others).alias("row"),
    )
    ranked = _ranked(leaves, FANOUT**block_levels).checkpoint()
    blocks = _block_proofs(ranked, block_levels).checkpoint()
    # The groups' roots are the leaves of the upper tree.
    roots = blocks.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("position"), F.col("node").alias("leaf"), F.col("tree").alias("row")
    )
    upper = _ranked(roots, FANOUT**block_levels).checkpoint()
    of_groups = upper.groupBy("tree", "block").cogroup(_block_proofs(upper, block_levels).groupBy("tree", "block")).applyInArrow(
        lambda own, top: _inner_proofs(own, _as_top(top), block_levels), _proved(T.StringType())
    )
    of_groups = of_groups.select(F.col("row").alias("tree"), "root", F.col("proof").alias("upper"))
    outer = blocks.join(of_groups, "tree").select(
        "tree", "block", F.concat("proof", "upper").alias("proof"), F.col("node").alias("subroot"), "root"
    )
    return ranked.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInArrow(
        lambda own, above: _inner_proofs(own, above, block_levels), _proved(ranked.schema["row"].dataType)
    )


def _as_top(outer: pa.Table) -> pa.Table:
    """A block's proof in the topmost tree, whose root is the last."""
    return outer.append_column("subroot", outer.column("node")).append_column("root", outer.column("node"))


def merkle_manifest(
    docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, group: str = "lang", order: str = "doc_id"
) -> DataFrame:
    """The manifest of a table: ``order`` and ``group`` of every row, its leaf, subroot, root and proof.

    A row read later is unchanged if ``fold(row_digest(*columns), proof)`` is the root.
    """
    rows = docs.select(F.col(order).alias("key"), F.col(group).alias("part"), row_digest(*columns).alias("leaf"))
    found = merkle_proofs(rows, "leaf", "part", "key")
    return found.select(
        F.col("row.key").alias(order), F.col("row.part").alias(group), "leaf", "subroot", "root", "proof"
    )
