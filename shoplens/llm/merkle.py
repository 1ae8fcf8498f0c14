"""A Merkle tree over a table: one digest that stands for all rows, and a proof for each row.

Rows are the leaves of one tree per group (for example per language), in a fixed order. The
groups' roots, in order of the group, are the leaves of the tree that gives the table's root.
A row's proof holds the digests of its siblings on the way up. Whoever has a row and its proof
can recompute the root without the other rows, and gets another root if the row was changed.

Each level is built by one self-join: a node's digest goes to the places of its siblings, which
follow from its own place by adding 1, 2, ... to its slot in the run. The nodes in slot zero then
hold their whole run and emit the parents. Only digests move between tasks; rows are hashed where
they are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.stats import global_positions
from shoplens.llm.common import stored

PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts in ``parts``, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for null, so that no two rows read alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, columns))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings on the way up."""
    return F.aggregate(path, leaf, lambda own, level: digest(level["before"], own, level["after"]))


def path_digest(path: Column) -> Column:
    """The digest of all siblings of a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, at, n, digest and more) with their siblings' digests, joined up: those ``before`` and those ``after`` them."""
    first = F.col("from") - F.col("from") % fanout
    told = nodes.select("tree", "n", F.col("at").alias("from"), "digest", F.explode(F.sequence(F.lit(1), F.lit(fanout - 1))).alias("shift")) \
        .select("tree", "n", (first + (F.col("from") + F.col("shift")) % fanout).alias("at"), "from", "digest").where("at < n")
    heard = told.groupBy("tree", "at").agg(F.sort_array(F.collect_list(F.struct("from", "digest"))).alias("siblings"))

    def side(wanted) -> Column:
        return F.coalesce(F.array_join(F.transform(F.filter("siblings", wanted), lambda s: s["digest"]), ""), F.lit(""))

    return nodes.join(heard, ["tree", "at"], "left").select(
        *nodes.columns, side(lambda s: s["from"] < F.col("at")).alias("before"), side(lambda s: s["from"] > F.col("at")).alias("after"))


def climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees, and their tops: ``tree``, ``height`` and ``digest``.

    ``leaves`` has ``tree``, ``at`` from 0, ``n`` (leaves in the tree), ``digest`` and any further columns.
    """
    if fanout < 2:
        raise ValueError("a run needs at least two nodes")
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, tops, nodes = [], [], leaves
    while True:
        tops.append(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        if most <= 1:
            return levels, stored(reduce(DataFrame.union, tops), "merkle_tops")
        level = stored(_with_siblings(nodes.where("n > 1"), fanout), "merkle_level")
        levels.append(level)
        nodes = level.where(F.col("at") % fanout == 0).select(
            "tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n"), digest("digest", "after").alias("digest"))
        most = -(-most // fanout)


def descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with what ``tops`` says of their tree, the siblings on the way up put before its ``path``."""
    told = [c for c in tops.columns if c not in ("tree", "height", "path")]
    above = tops.where(F.col("height") == len(levels)).select("tree", F.lit(0).cast("long").alias("at"), *told, "path")
    for height in reversed(range(len(levels))):
        own = [c for c in levels[height].columns if c not in ("tree", "at", "before", "after")] if height == 0 else []
        path = F.concat(F.array(F.struct("before", "after")).cast(PATH), "path").alias("path")
        below = levels[height].withColumn("up", F.floor(F.col("at") / fanout)).join(above.withColumnRenamed("at", "up"), ["tree", "up"])
        ended = tops.where(F.col("height") == height)
        ended = leaves.where("n = 1").join(ended, "tree") if height == 0 else ended.withColumn("at", F.lit(0).cast("long"))
        above = below.select("tree", "at", *own, *told, path).union(ended.select("tree", "at", *own, *told, "path"))
    return above if levels else leaves.join(above.drop("at"), "tree")


def prove(rows: DataFrame, digest_col: str, by: str, order: Sequence[str], fanout: int = 8) -> DataFrame:
    """``row`` (a struct of all columns of ``rows``), ``subroot``, ``root`` and ``path`` for every row.

    ``digest_col`` holds each row's digest. The rows with one value of ``by`` (null is a value)
    form a tree, ordered by ``order`` and then by digest, nulls first; the trees are ordered
    by ``by``. Every ``fanout`` consecutive nodes get a parent, the last ones of a level even
    if they are fewer, until one node is left. A tree of one row is that row's digest. ``path`` goes
    through the row's own tree and then through the tree of trees.

    Repeated rows are leaves of their own and prove equally well in either's place. An empty table
    gives no rows. Columns may have any names, as they stay inside ``row``.
    """
    kept = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "merkle_rows")
    key = [F.col(f"row.`{c}`") for c in (by, *order, digest_col)]
    at = global_positions(kept.select("row", key[0].alias("key")), [k.asc_nulls_first() for k in key], "position")
    # a tree is known by the position of its first row, which also puts the trees in order
    trees = stored(at.groupBy("key").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n")), "merkle_trees")
    found = at.join(trees.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")))
    leaves = stored(found.select("row", "tree", (F.col("position") - F.col("tree")).alias("at"), "n", F.col(f"row.`{digest_col}`").alias("digest")), "merkle_leaves")
    levels, tops = climb(leaves, fanout)

    # the tops are the leaves of one more tree, and its paths are the ends of theirs
    order_of_tops = global_positions(tops, [F.col("tree").asc()], "at")
    subroots = stored(order_of_tops.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(tops.count()).cast("long").alias("n"), "digest",
                                           F.struct("tree", "height").alias("top")), "merkle_subroots")
    over, last = climb(subroots, fanout)
    whole = descend(subroots, over, last.select("tree", "height", F.col("digest").alias("root"), F.array().cast(PATH).alias("path")), fanout)
    ends = stored(whole.select("top.tree", "top.height", F.col("digest").alias("subroot"), "root", "path"), "merkle_paths")
    return descend(leaves, levels, ends, fanout).select("row", "subroot", "root", "path")
