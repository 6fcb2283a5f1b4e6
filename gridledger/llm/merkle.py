"""A manifest of a dataset as a hash tree, with a proof for every row.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree.  Every node is labelled with the interval of leaf ranks
that it covers, so ancestors are the nodes whose intervals contain a leaf's, and
a node's siblings are what its own interval leaves of its parent's.

``PACK_LEVELS`` levels are built at a time: the nodes whose intervals lie within
that of one ancestor so many levels up stand together in a pack, and the packs'
tops are the leaves of the levels above.  Packs find their ancestors by a join on
the containing interval, in which no key has more than ``2 ** PACK_LEVELS`` rows,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.operators.keys import ids_for_large
from gridledger.session import materialize

PACK_LEVELS = 8
_PACK = 1 << PACK_LEVELS


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 byte count, a colon and the value, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _levels(digests: Column, size: Column) -> Column:
    """The digests of a pack's nodes by level, from below.  ``size`` counts the whole tree's nodes on the lowest level."""
    def parents(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
        return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))), 256))

    height = F.when(size >= _PACK, PACK_LEVELS).when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    steps = F.slice(F.sequence(F.lit(0), F.lit(PACK_LEVELS)), F.lit(2), height)
    return F.aggregate(steps, F.array(digests), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """What the parents' intervals hold besides those of the pack's node at ``place`` and its ancestors, from below."""
    def around(level: Column, height: Column) -> Column:
        own = F.call_function("shiftright", place, height)
        first = own - own % 2  # the parent covers this node and the next
        return F.struct(F.when(first < own, F.get(level, first)).otherwise("").alias("before"),
                        F.when(first == own, F.coalesce(F.get(level, own + 1), F.lit(""))).otherwise("").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), around)


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``nodes``: (tree, rank from 0 without gaps, size of the tree, digest, row).

    Returns (tree, row, digest, path, top) for each node, and (tree, digest) of the tops.
    """
    pack = F.shiftright("rank", PACK_LEVELS).alias("pack")
    packs = materialize(nodes.groupBy("tree", pack).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("rank", "digest", "row"))).alias("nodes")), "packs")
    packs = packs.withColumn("levels", _levels(F.col("nodes")["digest"], F.col("size")))
    tops = packs.select("tree", F.col("pack").alias("rank"), F.ceil(F.col("size") / _PACK).alias("size"),
                        F.element_at("levels", -1)[0].alias("digest"), F.col("pack").alias("row"))
    if largest > _PACK:
        above, roots = _grow(tops, -(-largest // _PACK))
        above = above.select("tree", F.col("row").alias("pack"), F.col("path").alias("further"), "top")
    else:
        none = F.array().cast("array<struct<before: string, after: string>>")
        above, roots = tops.select("tree", F.col("rank").alias("pack"), none.alias("further"), F.col("digest").alias("top")), tops
    members = F.transform("nodes", lambda node, place: F.struct(
        node["row"].alias("row"), node["digest"].alias("digest"), F.concat(_siblings(F.col("levels"), place), F.col("further")).alias("path")))
    return packs.join(above, ["tree", "pack"]).select("tree", "top", members.alias("members")).select(
        "tree", "top", F.inline("members")), roots.select("tree", "digest")


def manifest(docs: DataFrame, fields: Sequence[str], group: str, order: str, carry: Sequence[str] = ()) -> DataFrame:
    """(order, group, carry..., leaf, proof, subroot, root) for every row of docs.

    leaf digests the row's ``fields``; subroot is the top of the row's group, in
    which leaves ascend by ``order``; root is the top over all groups in
    ascending order.  Nulls come first, and form a group of their own.  Rows with
    one order value ascend by digest, so only equal rows are interchangeable.
    proof lists the siblings from the leaf to the root, those before and those
    after the node: ``fold(leaf, proof)`` gives the root.  ``carry`` names further
    columns to return; they may not be maps.
    """
    named = list(dict.fromkeys([order, group, *carry]))
    leaves = materialize(docs.select(
        F.col(f"`{group}`").alias("part"), F.col(f"`{order}`").alias("at"), leaf_digest([F.col(f"`{c}`") for c in fields]).alias("digest"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(named)]).alias("row")), "leaves")
    leaves = ids_for_large(leaves, [F.col("part"), F.col("at"), F.col("digest")], "place")
    trees = materialize(leaves.groupBy(F.col("part").alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = leaves.join(trees, F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("rank"), "size", "digest", "row")
    rows, roots = _grow(nodes, largest)

    ranked = ids_for_large(roots, [F.col("tree")], "place")
    last, _ = _grow(ranked.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("rank"), F.lit(count).alias("size"), "digest",
                                  F.col("tree").alias("row")), count)
    last = last.select(F.col("row").alias("tree"), F.col("path").alias("further"), F.col("top").alias("root"))
    return rows.join(last, "tree").select(
        *[F.col(f"row.c{n}").alias(c) for n, c in enumerate(named)], F.col("digest").alias("leaf"),
        F.concat("path", "further").alias("proof"), F.col("top").alias("subroot"), "root")
