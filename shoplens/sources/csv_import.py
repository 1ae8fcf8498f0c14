"""Importing tables from CSV files with declared types.

Every field is read as text first and then converted, so a value that doesn't fit its column is
known by name and with its original text. One pass over the files writes a table in two parts:
rows that fit the declared schema, and rows set aside with what was wrong. A record whose number of
fields differs from the header's is set aside whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.sinks import write_parquet

# columns that a row can't do without
REQUIRED: Mapping[str, Sequence[str]] = {"shop_orders": ("order_date",)}

# quotes inside a field are doubled; blanks and line breaks belong to the field
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
RECORD = "_record"


def converted(text: Column, dtype) -> Column:
    """``text`` as ``dtype``, null where it isn't one; dates are written yyyy-MM-dd and name a day of the calendar."""
    if isinstance(dtype, DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast(dtype))
    return text.try_cast(dtype)


def read_checked(spark: SparkSession, path: str, declared: StructType, required: Sequence[str] = ()) -> DataFrame:
    """The declared columns of the CSV files at ``path``, ``faults`` and ``original``.

    ``faults`` lists the columns at fault: those with text that isn't a value of their type, and empty
    ``required`` ones. ``original`` maps each column to its text and is null in rows without fault. For a
    record with another number of fields than the header, ``faults`` is empty and ``original``
    holds the record's text under the name ``record``. Empty fields are null, and so is empty text.
    """
    as_text = StructType().add(RECORD, StringType())
    for f in declared.fields:
        as_text.add(f.name, StringType())
    raw = spark.read.schema(as_text).options(enforceSchema=False, columnNameOfCorruptRecord=RECORD, **CSV_OPTIONS).csv(path)
    text = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in declared.fields}
    value = {f.name: text[f.name] if isinstance(f.dataType, StringType) else converted(text[f.name], f.dataType) for f in declared.fields}
    wrong = [F.when((value[c].isNull() & text[c].isNotNull()) | (text[c].isNull() if c in required else F.lit(False)), F.lit(c)) for c in text]
    ragged = F.col(RECORD).isNotNull()
    faults = F.when(ragged, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*wrong)))
    original = F.when(ragged, F.create_map(F.lit("record"), F.col(RECORD))).when(
        F.size(faults) > 0, F.create_map(*[x for c in text for x in (F.lit(c), text[c])]))
    return raw.select(*[value[c].alias(c) for c in value], faults.alias("faults"), original.alias("original"))


def import_csv(spark: SparkSession, path: str, name: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Import table ``name`` from ``path`` into ``out`` and return its accepted and its rejected rows."""
    declared = RAW_SCHEMAS[name]
    rows = read_checked(spark, path, declared, REQUIRED.get(name, ()))
    target = f"{out}/{name}.parquet"
    write_parquet(rows.withColumn("rejected", F.col("original").isNotNull()), target, partition_by=["rejected"])
    written = spark.read.schema(StructType([*rows.schema.fields]).add("rejected", "boolean")).parquet(target)
    return written.where("not rejected").select(*declared.names), written.where("rejected").select("faults", "original")


def import_report(name: str, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: records in the file, rejected and accepted ones, and the accepted rows' nulls and characters."""
    texts = [f.name for f in accepted.schema.fields if isinstance(f.dataType, StringType)]
    total = lambda cs: sum(cs, F.lit(0)).cast("long")
    kept = accepted.select(total(F.col(c).isNull().cast("int") for c in accepted.columns).alias("nulls"),
                           total(F.coalesce(F.char_length(c), F.lit(0)) for c in texts).alias("chars"))
    both = kept.select("nulls", "chars", F.lit(0).alias("out")).union(rejected.select(F.lit(0), F.lit(0), F.lit(1)))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return both.agg(F.count(F.lit(1)).alias("n_rows"), zero(F.sum("out")).alias("n_rejected"), zero(F.sum("nulls")).alias("n_nulls"),
                    zero(F.sum("chars")).alias("n_chars")).select(
        F.lit(name).alias("table_name"), "n_rows", "n_rejected", (F.col("n_rows") - F.col("n_rejected")).alias("n_accepted"), "n_nulls", "n_chars")


def import_csv_layer(spark: SparkSession, files: Mapping[str, str], out: str) -> DataFrame:
    """Import each table of ``files`` (name to path) into the folder ``out`` and report what arrived."""
    reports = [import_report(name, *import_csv(spark, path, name, out)) for name, path in files.items()]
    result = reports[0]
    for r in reports[1:]:
        result = result.union(r)
    return result
