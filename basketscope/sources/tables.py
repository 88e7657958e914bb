"""Reading the delivered tables with declared schemas.

Every table is read with its declared schema, and the schema stored in
the files is checked against it first: a missing column, an extra
column or a changed type raises ``SchemaMismatch`` instead of silently
producing NULLs or swapped values.  The check reads only Parquet
footers.  Columns are always bound by name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketscope import model
from basketscope.functions.months import Period

FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """The files do not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless both schemas have the same named, typed columns."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    retyped = sorted(n for n in set(have) & set(want) if have[n] != want[n])
    if missing or extra or retyped:
        parts = []
        if missing:
            parts.append(f"missing {missing}")
        if extra:
            parts.append(f"unexpected {extra}")
        if retyped:
            parts.append(
                "retyped " + ", ".join(f"{n}: {have[n].simpleString()} != {want[n].simpleString()}" for n in retyped)
            )
        raise SchemaMismatch(f"{what}: " + "; ".join(parts))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema."""
    check_schema(spark.read.parquet(path).schema, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def check_every_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Check the stored schema of each Parquet file at ``path`` on its own.

    Spark takes a table's schema from one of its files, and fills columns that others lack with NULLs.
    Each file's footer is read by a small Spark task, several at a time.
    """
    files = [unquote(f) for f in spark.read.schema(schema).parquet(path).inputFiles()]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(found, schema, file)


def table_path(directory: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_raw_sales(spark: SparkSession, path: str, period: Period | None = None) -> DataFrame:
    """Raw monthly rows of one area level, optionally cut to a period.

    The period cut is a range filter on ``month`` that reaches the
    Parquet scan, so row groups outside the period are skipped.
    """
    df = read_declared(spark, path, model.RAW_SALES_SCHEMA)
    if period is not None:
        df = df.where(period.contains("month"))
    return df


def read_small(spark: SparkSession, directory: str, period: Period | None = None) -> DataFrame:
    return read_raw_sales(spark, table_path(directory, "grocery_small"), period)


def read_mid(spark: SparkSession, directory: str, period: Period | None = None) -> DataFrame:
    return read_raw_sales(spark, table_path(directory, "grocery_mid"), period)


def read_area_lookup(spark: SparkSession, directory: str) -> DataFrame:
    return read_declared(spark, table_path(directory, "area_lookup"), model.AREA_LOOKUP_SCHEMA)


def read_districts(spark: SparkSession, directory: str) -> DataFrame:
    return read_declared(spark, table_path(directory, "districts"), model.DISTRICTS_SCHEMA)


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    return read_declared(spark, table_path(directory, "deliveries"), model.DELIVERIES_SCHEMA)
