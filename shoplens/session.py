"""Spark session settings the jobs are designed for.

On a cluster the session usually comes from the platform; ``SESSION_CONF``
lists the settings the plans rely on (adaptive execution with skew-join
splitting for the best-selling product, UTC session time) so they can be
passed to ``spark-submit --conf`` as well.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # streams keep every key they have seen; this store holds them on disk, not in the JVM's memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints written by the ordering helpers are removed once no plan refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "shoplens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def partition_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2,
                       min_partitions: int = 8) -> dict[str, str]:
    """Shuffle and scan settings sized so each partition holds about ``target_partition_bytes``.

    For 100 TB of input this gives about 400,000 shuffle partitions, which
    adaptive execution then coalesces per stage towards the advisory size; scan
    splits stay at the same size so a task's input fits executor memory.
    """
    n = max(min_partitions, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }
