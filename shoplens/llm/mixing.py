"""Mixing sources to target weights by an exact splitting tree.

Sizes are counted in words. Each source gets a target number of words. Its
documents fall into seeded blocks; whole blocks are drawn in a random order until
the target is met, and the last block is cut inside one document, so the words
taken equal the rounded target. A source below its target is repeated.

The drawn blocks are dealt to output shards by a binary tree: at each node a
random half of the blocks goes left. How many blocks of each source go left is
then a multivariate hypergeometric draw, and the quotas of the two sides add up
exactly. Blocks are disjoint, so shards can be written independently.

Only DataFrame functions run here. Tables that are sorted as a whole hold one row
per source or per drawn block, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stored

SPACE = r"\x20\x09-\x0D"
PLAN_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``total_share`` times all words by weight. No source gets more than
    ``max_repeat`` times its own words; what it can't take is shared by the others.
    """
    if min(weights) <= 0 or not 0 <= total_share <= max_repeat:
        raise ValueError("weights must be positive and total_share between 0 and max_repeat")
    cap = F.col("source_size") * float(max_repeat)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # sources fill up in the order of cap per weight; beyond those, target = level * weight
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(total_share) - full_before) / weight_left
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= cap / F.col("weight"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target")))


def deal_to_shards(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to the drawn blocks (``source``, ``block``, ``copy``) by the splitting tree."""
    out = units.withColumn("lo", F.lit(0)).withColumn("hi", F.lit(shards))
    for depth in range(max(0, shards - 1).bit_length()):
        node = Window.partitionBy("lo", "hi")
        half = F.floor((F.col("hi") - F.col("lo")) / 2)
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(depth), "source", "block", "copy"),
                                                 F.col("source").asc_nulls_last(), "block", "copy"))
        goes_left = place <= F.round(F.count(F.lit(1)).over(node) * half / (F.col("hi") - F.col("lo")))
        out = (out.withColumn("mid", (F.col("lo") + half).cast("int")).withColumn("left", goes_left)
               .withColumn("hi", F.when(F.col("left"), F.col("mid")).otherwise(F.col("hi")))
               .withColumn("lo", F.when(F.col("left"), F.col("lo")).otherwise(F.col("mid"))))
    return out.withColumn("shard", F.col("lo")).drop("lo", "hi", "mid", "left")


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeat: float = 2.0,
             shards: int = 24, blocks: int = 256, seed: int = 7,
             columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` (all, if not given) of ``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` is an array of (shard, words), one entry for each time the mix
    takes the document; ``words`` is below ``size`` only where a source's target
    ends inside the document. ``taken`` is the sum of the words.

    Null and empty texts have size 0 and are never taken. A null source is a source
    of its own. Rows that repeat both id and text share a cut evenly. Existing
    columns with the five names are replaced. The same input gives the same plan,
    however it is partitioned.
    """
    text, source = F.col(f"`{text_col}`"), F.col(f"`{source_col}`").cast("string")
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text)
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    digest = stored(docs.select(source.alias("source"), word_count(text).alias("size"), key.alias("key"),
                                block.alias("block")), "mix_sizes")
    sizes = digest.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
                                    weights, total_share, max_repeat), "mix_targets")

    wanted = F.round("target").cast("long")
    quota = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)) \
        .withColumn("rest", wanted - F.col("passes") * F.col("source_size"))
    drawn = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "source", "block"), "block")
    laid = (sizes.where("words > 0").join(F.broadcast(quota.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("end", F.sum("words").over(drawn)).withColumn("rest", F.greatest(
                F.lit(0), F.least("words", F.col("rest") - F.col("end") + F.col("words")))))

    # the one block of each source that the target cuts: its documents in key order, up to the rest
    cut = laid.where("rest > 0 and rest < words").select(F.col("source").alias("of"), F.col("block").alias("cut_block"), "rest")
    inside = Window.partitionBy("source").orderBy("key")
    ends = (digest.where("size > 0").join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("cut_block")))
            .groupBy("source", "key", "rest").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
            .withColumn("end", F.sum("words").over(inside))
            .where("end >= rest and end - words < rest")
            .select(F.col("source").alias("of"), F.col("key").alias("cut_key"),
                    F.round((F.col("rest") - F.col("end") + F.col("words")) / F.col("rows")).cast("long").alias("cut_words")))

    units = laid.select("source", "block", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int"))).alias("copy"), "passes", "rest", "words") \
        .where("copy < passes or rest > 0") \
        .withColumn("part", F.when(F.col("copy") < F.col("passes"), "all").when(F.col("rest") < F.col("words"), "cut").otherwise("all"))
    dealt = deal_to_shards(units.select("source", "block", "copy", "part"), shards, seed)
    by_block = (dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard", "part"))).alias("units"))
                .join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")), "left")
                .select(F.struct("source", "block").alias("place"), F.struct("units", "cut_key", "cut_words").alias("deal")))

    plan = F.transform("deal.units", lambda u: F.struct(
        u["shard"].alias("shard"),
        F.when((u["part"] == "all") | (F.col("key") < F.col("deal.cut_key")), F.col("size"))
        .when(F.col("key") == F.col("deal.cut_key"), F.col("deal.cut_words")).otherwise(F.lit(0)).cast("long").alias("words")))
    kept = [c for c in columns or docs.columns if c not in PLAN_COLUMNS]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), source.alias("source"),
                      word_count(text).alias("size"), key.alias("key"), block.alias("block"))
    total = F.broadcast(targets.select(F.struct("source").alias("of"), "source_size", "target"))
    return (row.join(total, F.struct(F.col("source")).eqNullSafe(F.col("of")))
            .join(by_block, F.struct("source", "block").eqNullSafe(F.col("place")), "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.filter(plan, lambda c: c["words"] > 0)))
            .withColumn("copies", F.coalesce("copies", F.expr("cast(array() as array<struct<shard:int,words:bigint>>)")))
            .select("row.*", "size", "source_size", "target", "copies",
                    F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]).alias("taken")))


def mixed_documents(plan: DataFrame, columns: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
                    seed: int = 7) -> DataFrame:
    """The mix itself: ``columns`` of each document once per copy, shuffled inside each shard."""
    return placed_documents(plan, columns, id_col, text_col, seed).select("row.*")


def placed_documents(plan: DataFrame, columns: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
                     seed: int = 7) -> DataFrame:
    """The mix with places: ``columns`` in the struct ``row``, ``shard``, and ``slot``, the gapless place in the shard from 0.

    Texts are never cut. Where a source's target ends inside a document, the document is in the
    mix if at least half of its words are within the target. Documents that aren't taken don't appear.
    """
    one = F.col("copy")
    rows = plan.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.struct(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("key"),
                       "size", F.posexplode("copies").alias("nth", "copy")).where(2 * one["words"] >= F.col("size"))
    order = F.xxhash64(F.lit(seed), F.col("key")[id_col], F.col("nth"), F.col("key")[text_col])
    dealt = rows.select("row", F.col("copy.shard").alias("shard"), order.alias("order")).repartition("shard").sortWithinPartitions("shard", "order")
    return dealt.select("row", "shard", (F.row_number().over(Window.partitionBy("shard").orderBy("order")) - 1).cast("long").alias("slot"))
