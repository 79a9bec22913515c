"""A Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs.

Documents are the leaves of one tree for each language, in the order of their ids; the trees' tops, in
the order of their languages, are the leaves of the tree that ends in the root. Two neighbours make the
node above them, and a last node without a neighbour makes one alone.

A tree is worked through in blocks of neighbouring nodes that share a subtree. On the way up each block
is reduced to its top, and the tops are the next level's nodes. On the way down each block meets what its
documents need from outside it: the siblings above its top. One function then finishes the block: it
rebuilds the subtree, joins the siblings inside and outside into proofs, and folds the leaves that are
to be checked up to the root. No task sees more than a block, however large a language is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import column, staged

_way = "left array<string>, right array<string>, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values in turn: ``-`` for a null, else its length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each group in the given order, and ``size``, the group's rows.

    Rows are sorted over the cluster and counted where they lie; a group may span many tasks.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = staged(ranged.withColumn("_row", F.monotonically_increasing_id()), "sorted")
    ranged = ranged.withColumn("_part", F.shiftright("_row", 33))
    runs = ranged.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole, earlier = Window.partitionBy(group), Window.partitionBy(group).orderBy("_part")
    before = F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    runs = runs.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    placed = ranged.join(runs, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.select(*rows.columns, "place", "size")


def merkle_manifest(
    docs: DataFrame,
    leaf: Column,
    checked: Column | None = None,
    doc_id: str = "doc_id",
    tree: str = "lang",
    siblings: bool = False,
    block_levels: int = 12,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256, folded_root`` and ``verified``.

    ``leaf`` is a document's digest, as from ``leaf_digest``; ``checked`` is a digest to hold against the
    manifest (the leaf itself if not given), which is folded with the siblings of the original. It is
    ``verified`` if that gives the root. ``proof_sha256`` covers all siblings from the leaf up. With
    ``siblings``, ``left`` and ``right`` hold them, one element for each level, empty where there is none.
    A block holds up to 2 ** ``block_levels`` nodes.

    A null language has its own tree, before all others. Rows with a null id come first in their tree;
    rows that repeat an id are ordered by their leaves, and each has its own proof. Without rows there is
    no root and the result is empty.
    """
    # Sorts like the language itself and can be joined on: null is empty, anything else has a mark before it.
    name = F.coalesce(F.concat(F.lit("+"), column(tree).cast("string")), F.lit(""))
    leaf = leaf.alias("node")
    rows = docs.select(name.alias("tree"), column(doc_id).alias("doc_id"), leaf, (leaf if checked is None else checked).alias("checked"))
    leaves = staged(numbered(rows, "tree", "doc_id", "node", "checked"), "leaves")
    levels = _reduced(leaves.select("tree", "place", "size", "node"), block_levels)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = staged(numbered(subroots, "tree", "name"), "subroots")
    top = _reduced(subroots.select("tree", "place", "size", "node"), block_levels)
    none = F.array().cast("array<string>")
    ways = top[-1].select("tree", "place", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(top[:-1]):
        ways = staged(_extended(nodes, ways, block_levels), "ways")
    ways = ways.join(subroots.select("place", "name", F.col("node").alias("_top")), "place")
    ways = ways.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("_top").alias("subroot"), "root")
    for nodes in reversed(levels[1:-1]):
        ways = staged(_extended(nodes, ways, block_levels), "ways")
    kind = rows.schema["doc_id"].dataType.simpleString()
    result = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    result += ", left array<string>, right array<string>" if siblings else ""

    def finish(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        return _finished(block, way, block_levels, siblings)

    return _exchanged(leaves, ways, block_levels).applyInPandas(finish, f"doc_id {kind}, {result}")


def _reduced(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes`` (tree, place, size and node) and the levels of blocks above it, up to one node for each tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        above = (int(block["size"].iloc[0]) - 1 >> block_levels) + 1
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [above], "node": [_subtree(block, block_levels)[-1][0]]})

    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        blocks = levels[-1].groupBy("tree", F.shiftright("place", block_levels).alias("block"))
        levels.append(staged(blocks.applyInPandas(top, "tree string, place long, size long, node string"), "blocks"))
    return levels


def _subtree(block: pd.DataFrame, block_levels: int) -> list[list[str]]:
    """The levels of a block's tree: its nodes, and so on up to its top, or to the whole tree's if that is lower."""
    levels = [block.sort_values("place")["node"].tolist()]
    for _ in range(min(block_levels, (int(block["size"].iloc[0]) - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[at : at + 2])) for at in range(0, len(below), 2)])
    return levels


def _beside(level: list[str]) -> list[tuple[str, str]]:
    """What stands left and right of each node under the same parent; empty where nothing does."""
    return [(level[at - 1], "") if at % 2 else ("", "".join(level[at + 1 : at + 2])) for at in range(len(level))]


def _exchanged(nodes: DataFrame, ways: DataFrame, block_levels: int):
    """Each block of ``nodes`` together with the way from its top to the root."""
    return nodes.groupBy("tree", F.shiftright("place", block_levels)).cogroup(ways.groupBy("tree", "place"))


def _extended(nodes: DataFrame, ways: DataFrame, block_levels: int) -> DataFrame:
    """The ways from the ``nodes`` to the root, given those from the tops of their blocks."""

    def extend(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        beside, beyond = [_beside(level) for level in _subtree(block, block_levels)[:-1]], way.iloc[0]
        found = block[["tree", "place"]].sort_values("place").reset_index(drop=True)
        for side, name in enumerate(("left", "right")):
            found[name] = [[level[at >> k][side] for k, level in enumerate(beside)] + list(beyond[name]) for at in found.index]
        return found.assign(subroot=beyond["subroot"], root=beyond["root"])

    return _exchanged(nodes, ways, block_levels).applyInPandas(extend, f"tree string, place long, {_way}")


def _finished(block: pd.DataFrame, way: pd.DataFrame, block_levels: int, siblings: bool) -> pd.DataFrame:
    """The rows of the manifest for the leaves of one block."""
    beside = [_beside(level) for level in _subtree(block, block_levels)[:-1]]
    beyond = way.iloc[0]
    outside = list(zip(beyond["left"], beyond["right"]))
    rows = []
    leaves = block.sort_values("place")
    for at, (doc_id, leaf, node) in enumerate(zip(leaves["doc_id"], leaves["node"], leaves["checked"])):
        steps = [level[at >> k] for k, level in enumerate(beside)] + outside
        for left, right in steps:
            node = digest(left + node + right)
        proof = digest("".join(left + right for left, right in steps))
        row = (doc_id, leaf, beyond["subroot"], beyond["root"], proof, node, node == beyond["root"])
        rows.append((*row, *map(list, zip(*steps))) if siblings and steps else (*row, [], []) if siblings else row)
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "left", "right"]
    return pd.DataFrame(rows, columns=names[: len(rows[0])])
