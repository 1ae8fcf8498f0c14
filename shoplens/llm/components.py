"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored


def merge_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 .. n - 1 and edges (a, b): the smallest node of each node's component."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect the same nodes: each node with the smallest one of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    label = merge_labels(at[:len(a)], at[len(a):], len(nodes))
    leaf = label != np.arange(len(nodes))
    return nodes[leaf], nodes[label[leaf]]


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a, b = stars(np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([b, batch.column(1).to_numpy()]))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``, not null) that isn't its component's root.

    Each round contracts every node into a neighbour and keeps the edges between
    what remains, so the edges shrink until none is left. Rounds choose the smallest
    neighbour by number and by a fresh hash in turn: the first ends stars at once, the
    second ends long chains in a logarithmic number of rounds.
    """
    def thin(df: DataFrame) -> DataFrame:
        return stored(df.mapInArrow(_as_stars, "a long, b long"), "edges")

    left, result, rounds = thin(edges.select("a", "b")), None, 0
    while not left.isEmpty():
        rank = (lambda c: F.struct(F.xxhash64(F.lit(rounds), c), c)) if rounds % 2 else (lambda c: F.struct(c.alias("r"), c))
        both = left.union(left.select("b", "a"))
        step = both.groupBy("a").agg(F.min_by("b", rank(F.col("b"))).alias("b")).where(rank(F.col("b")) < rank(F.col("a")))
        step = stored(step.select(F.col("a").alias("node"), F.col("b").alias("root")), "contraction")
        onto = lambda df, c: df.join(step.withColumnRenamed("node", c), c, "left").withColumn(c, F.coalesce("root", c)).drop("root")
        left = thin(onto(onto(left, "a"), "b").select("a", "b").where("a <> b").distinct())
        if result is None:
            result = step
        else:
            moved = result.withColumnRenamed("root", "via").join(step.withColumnRenamed("node", "via"), "via", "left")
            fresh = step.join(result.select("node"), "node", "left_anti")
            result = stored(moved.select("node", F.coalesce("root", "via").alias("root")).union(fresh.select("node", "root")), "roots")
        rounds += 1
    return left.select(F.col("a").alias("node"), F.col("b").alias("root")) if result is None else result
