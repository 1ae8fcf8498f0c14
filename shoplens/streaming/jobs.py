"""Structured Streaming jobs over landing folders of raw rows.

Rows land as Parquet files in a landing folder, in any order and in files of any size. Exact copies
count once however far apart they land, and no row is dropped for being late: the
streams remember every key they have seen in Spark's state store, without a watermark. They use the
store that ``shoplens.session`` names, which keeps its keys on disk, whatever the session's own setting.

Each micro-batch writes what it adds into a folder of its own, named by the batch's number. A batch
that runs again after a failure writes the same folder again, so a stop at any point changes
nothing. Results are sums, or latest rows, over these folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.functions.columns import count_if, gross
from shoplens.operators.customers import join_spells
from shoplens.operators.marts import STATUSES, TRANSACTION_MASTER_COLUMNS, ordered_lines_master
from shoplens.session import SESSION_CONF
from shoplens.sources.schemas import RAW_SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_landing(spark: SparkSession, path: str, table: str, files_per_batch: int) -> DataFrame:
    """A table's landing folder as a stream with the table's declared schema."""
    return (spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(path))


def run_stream(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], out: str, checkpoint: str, mode: str = "append") -> None:
    """Take in all that landed since the last run; ``summarise`` makes of each batch what is kept of it in ``out``."""
    def keep(batch: DataFrame, number: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{out}/batch={number}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(keep).trigger(availableNow=True)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, SESSION_CONF[STATE_STORE])  # a stream copies the settings when it starts
    try:
        query = writer.start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def read_kept(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """Everything that the batches kept; no rows before the first batch."""
    try:
        return spark.read.schema(schema).parquet(out)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------ daily counts

ORDER_COUNTS = "order_date date, n_orders long, " + ", ".join(f"n_{s} long" for s in STATUSES)


def daily_order_counts_stream(spark: SparkSession, orders_landing: str, work_dir: str, files_per_batch: int = 1_000) -> None:
    """Bring the counts up to date with everything landed so far.

    One stream passes each order once, another each customer once a day, so what the batches count adds up.
    """
    landed = read_landing(spark, orders_landing, "shop_orders", files_per_batch)
    run_stream(landed.dropDuplicates(["order_id"]), lambda new: new.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), *[count_if(F.col("order_status") == s).alias(f"n_{s}") for s in STATUSES]),
        f"{work_dir}/orders", f"{work_dir}/checkpoint-orders")
    run_stream(landed.select("order_date", "customer_id").dropDuplicates(), lambda new: new.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_customers")), f"{work_dir}/customers", f"{work_dir}/checkpoint-customers")


def daily_order_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    orders = read_kept(spark, f"{work_dir}/orders", ORDER_COUNTS)
    customers = read_kept(spark, f"{work_dir}/customers", "order_date date, n_customers long")
    names = ["n_orders", "n_customers", *[f"n_{s}" for s in STATUSES]]
    return orders.unionByName(customers, allowMissingColumns=True).groupBy("order_date").agg(*[F.sum(n).cast("long").alias(n) for n in names])


def stream_daily_order_counts(spark: SparkSession, orders_landing: str, work_dir: str) -> DataFrame:
    daily_order_counts_stream(spark, orders_landing, work_dir)
    return daily_order_counts_result(spark, work_dir)


# ----------------------------------------------------------- ledger days

LINE_SUMS = "order_id long, product_id long, n_lines long, units long, revenue double"


def ledger_stream(spark: SparkSession, lines_landing: str, work_dir: str, files_per_batch: int = 1_000) -> None:
    """Take in all order lines that landed since the last run, summed per order and product."""
    new = read_landing(spark, lines_landing, "order_lines", files_per_batch).dropDuplicates(["order_id", "line_no"])
    run_stream(new, lambda lines: lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"), F.sum(gross()).alias("revenue")), f"{work_dir}/lines", f"{work_dir}/checkpoint")


def ledger_result(spark: SparkSession, orders: DataFrame, products: DataFrame, work_dir: str) -> DataFrame:
    """Daily ledger of all lines so far, each on its order's date; orders and products are read as they are now."""
    lines = read_kept(spark, f"{work_dir}/lines", LINE_SUMS).join(products.select("product_id", "cogs"), "product_id", "left")
    dated = lines.join(orders.select("order_id", "order_date").distinct(), "order_id")
    return dated.groupBy("order_date").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").cast("long").alias("units"), F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.col("units") * F.col("cogs")), F.lit(0.0)).alias("cogs"))


def stream_ledger_days(spark: SparkSession, lines_landing: str, orders: DataFrame, products: DataFrame,
                       work_dir: str) -> DataFrame:
    ledger_stream(spark, lines_landing, work_dir)
    return ledger_result(spark, orders, products, work_dir)


# ------------------------------------------------- line-grain mart stream

def transaction_master_stream(spark: SparkSession, lines_landing: str, orders_landing: str, customers: DataFrame,
                              zip_areas: DataFrame, products: DataFrame, payments: DataFrame, shipments: DataFrame,
                              promotions: DataFrame, work_dir: str, files_per_batch: int = 1_000) -> DataFrame:
    """Append the lines that are complete by now to the line-grain mart, and return the mart.

    Lines and orders are joined as streams. Whichever comes first waits in the join's state until
    the other is there, however long that takes; then the line enters the mart, once.
    """
    packed = lambda landing, table, keys, name: read_landing(spark, landing, table, files_per_batch) \
        .dropDuplicates(keys).select("order_id", F.struct(*RAW_SCHEMAS[table].names).alias(name))
    both = packed(lines_landing, "order_lines", ["order_id", "line_no"], "line").join(packed(orders_landing, "shop_orders", ["order_id"], "order"), "order_id")

    def build(met: DataFrame) -> DataFrame:
        # one reading of the batch: each further one would run the streams' join again
        return ordered_lines_master(met, customers, zip_areas, products, payments, shipments, promotions)

    run_stream(both, build, f"{work_dir}/mart", f"{work_dir}/checkpoint")
    no_rows = spark.createDataFrame([], StructType().add("line", RAW_SCHEMAS["order_lines"]).add("order", RAW_SCHEMAS["shop_orders"]))
    schema = build(no_rows).schema
    return read_kept(spark, f"{work_dir}/mart", schema).select(*TRANSACTION_MASTER_COLUMNS)


# ----------------------------------------------------------- buying spells

SPELLS = "customer_id long, first_date date, last_date date, n_orders long"


def buying_spells_stream(spark: SparkSession, orders_landing: str, work_dir: str, files_per_batch: int = 1_000) -> None:
    """Take in all orders that landed since the last run; each batch keeps the spells among its own new orders."""
    new = read_landing(spark, orders_landing, "shop_orders", files_per_batch).dropDuplicates(["order_id"])
    run_stream(new, lambda orders: join_spells(orders.groupBy("customer_id", F.col("order_date").alias("first_date"), F.col("order_date").alias("last_date")).agg(
        F.count(F.lit(1)).alias("n_orders"))), f"{work_dir}/spells", f"{work_dir}/checkpoint")


def buying_spells(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each customer's buying spells over all orders so far; a late order may have joined two of them."""
    return join_spells(read_kept(spark, f"{work_dir}/spells", SPELLS))


# ------------------------------------------------------------ order upsert

def _latest(orders: DataFrame) -> DataFrame:
    """One row per order, the one loaded last."""
    row = F.struct(*RAW_SCHEMAS["shop_orders"].names)
    return orders.groupBy("order_id").agg(F.max_by(row, "loaded_at").alias("row"))


def upsert_orders_stream(spark: SparkSession, orders_landing: str, work_dir: str, files_per_batch: int = 1_000) -> None:
    """Merge every landed order by key: the stream's state holds each order's latest row, and a batch keeps the rows it touched."""
    landed = read_landing(spark, orders_landing, "shop_orders", files_per_batch)
    run_stream(_latest(landed), lambda changed: changed.select("row.*"), f"{work_dir}/orders", f"{work_dir}/checkpoint", mode="update")


def orders_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The keyed orders table: one row per order_id, the one loaded last."""
    return _latest(read_kept(spark, f"{work_dir}/orders", RAW_SCHEMAS["shop_orders"])).select("row.*")


def upsert_orders_by_key(spark: SparkSession, orders_landing: str, work_dir: str) -> DataFrame:
    upsert_orders_stream(spark, orders_landing, work_dir)
    return orders_table(spark, work_dir)
