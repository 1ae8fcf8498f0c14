"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.sources.sinks import new_run_dir


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` into a new run folder on shared storage and read it back.

    Used where several later steps read a result: it is computed once, and a lost
    executor costs a re-read of the written table instead of a recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table.parquet"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
