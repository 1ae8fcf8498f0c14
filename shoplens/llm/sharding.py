"""Shuffling documents into output shards in two passes.

Pass one scatters the records by seeded hashes: first to a shard, then to one of
the shard's buckets, whose number keeps each bucket within a task's memory. Pass two
shuffles each bucket by Fisher-Yates and writes it. A uniform scatter followed by a
uniform shuffle of each bucket gives a uniform order of the whole shard.

A document's shard depends on its id and the number of shards alone. The shard is
the one whose seeded hash with the id is highest, so one more shard takes documents
only into itself and moves none between the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stored

OWN = ("size", "shard", "bucket", "place")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The number in 0 .. shards - 1 whose hash with ``key`` is highest."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    return F.greatest(F.struct(F.lit(-2 ** 63).alias("h"), F.lit(0).alias("s")), *[
        F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("h"), F.lit(s).alias("s")) for s in range(shards)])["s"]


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A uniform permutation: each place, from the last, swaps with one at or before it."""
    order = list(range(n))
    picks = (rng.random(n) * np.arange(1, n + 1)).astype(np.int64).tolist()
    for i in range(n - 1, 0, -1):
        j = picks[i]
        order[i], order[j] = order[j], order[i]
    return np.asarray(order, dtype=np.int64)


def shuffle_bucket(bucket: pa.Table, seed: int) -> pa.Table:
    """Shuffle one bucket; the seed and the bucket's number fix the result, not the order of arrival."""
    arrived = bucket.sort_by([("order_id", "ascending"), ("order_text", "ascending")])
    rng = np.random.default_rng([seed, arrived["shard"][0].as_py(), arrived["bucket"][0].as_py()])
    mixed = arrived.take(pa.array(fisher_yates(arrived.num_rows, rng)))
    return pa.table({"row": mixed["row"], "size": mixed["size"], "shard": mixed["shard"], "bucket": mixed["bucket"],
                     "place": pa.array(np.arange(mixed.num_rows), pa.int64())})


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    bucket_bytes: int = 16 << 20, seed: int = 7) -> DataFrame:
    """Write ``docs`` as shuffled shards and return the written table.

    The files lie in one folder per shard. The result has all columns of ``docs``
    in the struct ``row`` (so no name can clash), and ``size`` (UTF-8 bytes of the
    text plus 8), ``shard`` and ``slot``, the gapless place in the shard from 0.

    A null text has 0 bytes. Null ids hash like a value of their own. Repeated ids go
    to the same shard. An empty table gives no rows. ``bucket_bytes`` is the aim for
    a bucket's size; a bucket is larger only if a single document, or rows that
    repeat one id, are.
    """
    text, key = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scattered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.alias("size"),
        shard_of(key, shards, seed).alias("shard"), F.pmod(F.xxhash64(F.lit(seed + 1), key), F.lit(buckets)).cast("int").alias("bucket"),
        F.xxhash64(key).alias("order_id"), F.xxhash64(text).alias("order_text"))
    schema = scattered.drop("order_id", "order_text").withColumn("place", F.lit(0).cast("long")).schema

    def shuffle(bucket: pa.Table) -> pa.Table:
        return shuffle_bucket(bucket, seed)

    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    written = stored(shuffled, "shards", partition_by=["shard"])

    held = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("held"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # written first, so that Spark knows how small it is and doesn't shuffle the documents to join it
    starts = stored(held.select("shard", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start")), "shard_starts")
    return written.join(starts, ["shard", "bucket"]).select(
        "row", "size", "shard", (F.col("start") + F.col("place")).alias("slot"))
