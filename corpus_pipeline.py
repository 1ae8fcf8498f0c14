"""Preparing a training corpus from a table of documents, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes
every stage's result to shared storage and reads it back as the next one's input, so a
lost executor never costs more than one stage. Every stage takes null and empty texts, null
sources, repeated rows and an empty table; texts that pass are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import benchmark_overlap, mixing, ngram_join, sharding, toxicity
from shoplens.llm.common import stored
from shoplens.llm.queries import table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the severity model, trained on the labelled ones, doesn't take for toxic."""
    model = toxicity.train_severity(docs, table(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(~F.col("is_toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return ngram_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which fewer than one word in twenty repeats a benchmark passage."""
    hits = benchmark_overlap.benchmark_hits(docs, table(spark, root, "benchmark"))
    return hits.where(~F.col("contaminated")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A mix of one and a half times the words, sources weighing 3, 1, 2 in turn; repeats are rows of their own.

    Texts stay whole. Documents without words, null texts among them, add nothing to the mix and leave here.
    """
    return mixing.mixed_documents(mixing.mix_plan(docs), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with the shard and the place in it where they were written, in random order."""
    return sharding.shard_documents(docs).select("row.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
