"""Reading the raw layer with enforced schemas.

``load_tables`` returns a lazy catalog: nothing is scanned until an action, and
Catalyst prunes each table to the columns a query uses and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a layer folder (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def enforce_schema(df: DataFrame, declared: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or retyped column."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema enforced."""
    declared = RAW_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.parquet(table_path(root, name))
    elif fmt == "csv":
        df = spark.read.csv(f"{root.rstrip('/')}/{name}.csv", header=True, schema=declared)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return enforce_schema(df, declared, name)


class Catalog(Mapping):
    """Lazy mapping of table name to DataFrame for one layer folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read the named raw tables (all twelve by default) from ``root``."""
    cat = Catalog(spark, root)
    return {n: cat[n] for n in (names or RAW_TABLES)}
