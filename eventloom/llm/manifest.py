"""Merkle manifest of a dataset: a digest of every row, one root over all of them, and a proof for each row.

Rows are the leaves of one tree per group (such as a language), in order of
their id; the groups' roots are the leaves of a last tree. Whoever knows the
root alone can check any row with its proof.

Trees are evaluated by time-forward processing. Nodes are labelled by level and
place, and a priority queue ordered by label delivers each digest to its
parent. The queue's outer part is Spark's shuffle, which brings the digests of
one block of leaves together; its inner part is a heap in the task, which works
the block off up to its own root. Block roots are the next round's leaves, so
a billion rows take three rounds. A reversed sweep then hands the proofs
down: a node passes its own proof on to its children, each of which puts its
sibling in front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.tables import staged


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of the siblings in a proof, from the leaf's up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substr(step, F.lit(2))), ""), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to along its proof; any other than the dataset's refutes the leaf."""
    def parent(digest: Column, step: Column) -> Column:
        sibling = F.substr(step, F.lit(2))
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def forward(leaves: Sequence[str], height: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes over a block of leaves, by ``(level, place)`` in the order of their labels."""
    nodes, queue = {}, []
    for at, digest in enumerate(leaves):
        nodes[0, at] = digest
        if height:
            heappush(queue, (1, at >> 1, at, digest))
    while queue:
        level, at, _, digests = heappop(queue)
        while queue and queue[0][:2] == (level, at):
            digests += heappop(queue)[3]
        nodes[level, at] = hashlib.sha256(digests.encode()).hexdigest()
        if level < height:
            heappush(queue, (level + 1, at >> 1, at, nodes[level, at]))
    return nodes


def backward(leaves: Sequence[str], height: int, above: list[str]) -> list[list[str]]:
    """Each leaf's proof, given that of the block's root: ``<`` or ``>`` and the sibling on that side, or ``.`` without one."""
    nodes, proofs = forward(leaves, height), {(height, 0): above}
    for level, at in reversed(nodes):
        if level < height:
            sibling = nodes.get((level, at ^ 1))
            step = "." if sibling is None else ("<" if at & 1 else ">") + sibling
            proofs[level, at] = [step, *proofs[level + 1, at >> 1]]
    return [proofs[0, at] for at in range(len(leaves))]


def _height(size: int, levels: int) -> int:
    return min(levels, (size - 1).bit_length())


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their place ``at`` in their tree and the tree's ``size``, by a sort across the cluster.

    Only the number of rows that each sorted part has of a tree is summed up along the tree.
    """
    keys = ["tree", *order]
    row = F.monotonically_increasing_id()
    rows = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", row), "leaves")
    part = F.shiftright("row", 33)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = staged(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "tree-parts")
    placed = rows.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _raised(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks, as nodes of the next round."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        size = rows["size"][0].as_py()
        height = _height(size, levels)
        root = forward(rows["digest"].to_pylist(), height)[height, 0]
        return pa.table({"tree": rows["tree"][:1], "digest": [root], "at": [rows["at"][0].as_py() >> levels], "size": [-(-size >> levels)]})

    block = F.shiftright("at", levels).alias("block")
    nodes = nodes.select("tree", "digest", "at", "size")
    return nodes.groupBy("tree", block).applyInArrow(run, "tree string, digest string, at long, size long")


def _proved(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Nodes with ``proof`` and ``subroot``, given those of their blocks' roots."""
    def run(rows: pa.Table, root: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        proofs = backward(rows["digest"].to_pylist(), _height(rows["size"][0].as_py(), levels), root["proof"][0].as_py())
        rows = rows.drop_columns("block").append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        return rows.append_column("subroot", pa.array(root["subroot"].to_pylist() * len(rows), pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    nodes = nodes.withColumn("block", F.shiftright("at", levels))
    above = above.select("tree", F.col("at").alias("block"), "proof", "subroot")
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(run, f"{schema}, proof array<string>, subroot string")


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, and so on up to the roots of the trees."""
    rounds, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while len(rounds) == 1 or size > 1:
        rounds.append(staged(_raised(rounds[-1], levels), "block-roots"))
        size = -(-size >> levels)
    return rounds


def manifest(documents: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             id_column: str = "doc_id", group_column: str = "lang", carry: Sequence[str] = (), levels: int = 12) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` for every row, and the columns named in ``carry``.

    ``leaf`` is the digest of the row's ``fields``; groups are ordered by their
    bytes, a null group first. Rows that share an id, or have none, are ordered
    by their digests (null ids first), so the root depends on the rows alone.
    An empty table has no rows and no root. Columns to carry are numbers or texts.
    A task works off ``levels`` levels at a time, so it holds blocks of 4,096 leaves by default.
    """
    tree = F.when(F.col(group_column).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(group_column).cast("string")))
    carried = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rows = documents.select(F.col(id_column).alias("doc_id"), tree.alias("tree"), row_digest(*fields).alias("digest"), *carried)
    leaves = _placed(rows, ["doc_id", "digest"])
    rounds = _rounds(leaves, levels)
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _placed(groups, ["group"])
    group_rounds = _rounds(groups, levels)
    root = group_rounds[-1].select("digest").first()
    above = group_rounds[-1].select("tree", "at", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    for nodes in reversed(group_rounds[:-1]):
        above = _proved(nodes, above, levels)
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"))
    # The trees' roots are the leaves of the last tree: their proofs begin there.
    for nodes in reversed(rounds[:-1]):
        above = _proved(nodes, above, levels)
    return above.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root[0] if root else None).alias("root"), "proof",
                        *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)])
