"""Writing marts and layers, and where jobs keep their output.

Jobs write into a fresh run folder that they create themselves, under the
folder named by the ``shoplens.output.dir`` setting, else under
``spark.checkpoint.dir`` (shared storage on a cluster), else, in local mode
only, under the warehouse directory. Nothing outside a job's own run folder is
ever removed.

A result that others load by name is published: a record under the same base
folder says which run folder holds its current version. Publishing again
replaces the version that readers see in one step.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "shoplens.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Shared base folder for job output and lineage cuts."""
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    if not (spark.sparkContext.master or "").startswith("local"):
        raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all executors share")
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/") + "/shoplens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one under the storage root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or f"{storage_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``; the run owns everything under it."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None,
                  partition_by: list[str] | None = None, single_file: bool = False, gathered: bool = False) -> None:
    """Write Parquet compressed with ZSTD into a folder owned by the current run.

    ``single_file`` is for small results (a daily series): one shuffle into
    one partition, sorted inside it. It never uses ``coalesce(1)``, which would
    pull the whole upstream plan into a single task.

    ``gathered`` says that the rows of one ``partition_by`` value already lie in few tasks.

    ``mode('overwrite')`` only ever replaces a partial attempt of the same run
    (a retried stage after a lost executor), because callers pass paths inside
    their own run folder.
    """
    # rows of one partition value go to one task, or to several if they are many, not to one file per task
    out = df.hint("rebalance", *partition_by) if partition_by and not sort_by and not gathered else df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    writer = out.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, sort_by: list[str] | None = None) -> None:
    """Headered CSV, for exchanging cleaned tables and features with other tools."""
    out = df.repartition(1) if single_file else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by) if single_file else out.orderBy(*sort_by)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a written table back (also cuts the lineage of the plan that wrote it)."""
    return spark.read.parquet(path)


PUBLISHED = "path string, at string"


def _records(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/published/{name.replace(' ', '_')}"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make ``path`` the version that ``published(spark, name)`` finds from now on."""
    at = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="microseconds")
    # a folder for each record, so that jobs can publish at the same time
    spark.createDataFrame([(path, at)], PUBLISHED).coalesce(1).write.parquet(f"{_records(spark, name)}/{uuid.uuid4().hex}")


def published(spark: SparkSession, name: str) -> str:
    """The folder of the current version of ``name``."""
    try:
        records = spark.read.schema(PUBLISHED).option("recursiveFileLookup", "true").parquet(_records(spark, name))
        path = records.agg(F.max_by("path", "at")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        path = None
    if path is None:
        raise LookupError(f"{name} has not been written yet")
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint (in ``spark.checkpoint.dir``) when a result is reused.

    Meant for results reused several times in one plan, such as a daily series
    that many features read: it is computed once instead of once per reader.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_tables(spark: SparkSession, frames: dict[str, DataFrame], out: str, max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent tables concurrently (one Spark job each) under ``out``; return them read back."""
    from concurrent.futures import ThreadPoolExecutor

    def one(item):
        name, df = item
        path = f"{out}/{name}.parquet"
        write_parquet(df, path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        paths = dict(pool.map(one, frames.items()))
    return {name: read_back(spark, path) for name, path in paths.items()}
