"""The supplier's monthly CSV files: reading a period's files and writing them back out.

The supplier delivers ``<Mon>_<level>_grocery.csv`` per month and level
(``lsoa`` small areas, ``msoa`` mid areas), comma-separated with a header.
File names carry no year, so a period's files are dated by their place
in the period: for a start in November, ``Nov``, ``Dec``, ``Jan`` are the
period's first, second and third months, in that calendar order.

Columns are always bound by name.  All files of one level are read in
one scan whose schema is taken from the first file's header, with
``enforceSchema`` off, so a file of that level whose columns are in a
different order fails instead of silently swapping values.  Different
levels are read separately and combined with ``unionByName``.

``load_supplier_files`` reads deliveries as they arrive, each in a folder
named by its id.  There, every file may have its own column order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketscope import model
from basketscope.functions.measures import normalise_area_code, parse_measure
from basketscope.functions.months import MONTH_NAMES, month_from_name, period
from basketscope.sources.tables import SchemaMismatch

EXPORT_COLUMNS = ["area_id", *model.MEASURE_COLUMNS, "num_transactions"]

EXPORT_READ_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in model.MEASURE_COLUMNS],
        T.StructField("num_transactions", T.LongType()),
        T.StructField("area_level", T.StringType()),
        T.StructField("month", T.DateType()),
    ]
)


LOADED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("area_level", T.StringType()),
        T.StructField("month", T.DateType()),
        *EXPORT_READ_SCHEMA.fields[:-2],
    ]
)


def supplier_file_name(month, level: str) -> str:
    """``Jan_lsoa_grocery.csv`` for a January small-area file."""
    return f"{MONTH_NAMES[month.month - 1]}_{model.LEVEL_TO_SUPPLIER[level]}_grocery.csv"


def _read_level(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    header = spark.read.option("header", True).csv(paths[0]).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .csv(list(paths))
        .withColumn("_file", F.col("_metadata.file_name"))
    )


def read_supplier_period(
    spark: SparkSession,
    directory: str,
    year: int,
    start_month: int,
    length: int = 3,
    levels: Sequence[str] = (model.SMALL, model.MID),
) -> DataFrame:
    """A period's supplier files of both levels as raw rows with ``area_level`` and ``month``.

    Columns the files do not carry (delivery id, load time, district) are
    NULL; measure and count columns stay text as delivered.  A missing
    file is Spark's ``PATH_NOT_FOUND`` error.
    """
    p = period(year, start_month, length)
    by_name = {MONTH_NAMES[m.month - 1]: m for m in p.months}
    month_of_file = F.create_map(*[x for name, m in by_name.items() for x in (F.lit(name), F.lit(m))])
    frames = []
    for level in levels:
        dir_ = directory.rstrip("/")
        raw = _read_level(spark, [f"{dir_}/{supplier_file_name(m, level)}" for m in p.months])
        raw = raw.withColumn("month", month_of_file[F.substring_index("_file", "_", 1)]).drop("_file")
        columns = []
        for f in model.RAW_SALES_SCHEMA.fields:
            if f.name == "month" or (f.name in raw.columns and isinstance(f.dataType, T.StringType)):
                columns.append(F.col(f.name))
            elif f.name in raw.columns:
                columns.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
            else:
                columns.append(F.lit(None).cast(f.dataType).alias(f.name))
        frames.append(raw.select(F.lit(level).alias("area_level"), *columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: The delivery's folder, the month and the level in the path of a delivered file.
DELIVERED_FILE = r"(\d+)/([A-Z][a-z]{2})_(lsoa|msoa)_grocery(?:_v\d+)?\.csv$"

#: How the supplier quotes text that holds commas, quotes or line breaks.
_QUOTED = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier's files under ``folder``: (``path``, ``delivery_id``, ``month_number``, ``area_level``).

    Other files are left out.  Only the folders are listed; no file is read.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    part = lambda i: F.regexp_extract("path", DELIVERED_FILE, i)
    level = F.when(part(3) == model.LEVEL_TO_SUPPLIER[model.SMALL], model.SMALL).otherwise(model.MID)
    return found.where(F.col("path").rlike(DELIVERED_FILE)).select(
        "path", part(1).cast("long").alias("delivery_id"), month_from_name(part(2)).alias("month_number"), level.alias("area_level")
    )


def load_supplier_files(spark: SparkSession, folder: str, year: int = 2022, start_month: int = 1) -> DataFrame:
    """The rows of all files delivered for three months from ``start_month``, repeated rows kept.

    Files lie in one folder per delivery, ``<delivery_id>/<Mon>_<level>_grocery.csv``.  Their names carry
    no year, so a month is dated by its place in the period.  Codes are normalised and measures parsed.
    Columns go by the header of each file, in any order, and others than the needed ones are ignored; a
    file that lacks one raises ``SchemaMismatch``.  A month without a file gives no rows.

    Text may hold line breaks, so a file is read by one task.  Files with the same header share a scan.
    """
    p = period(year, start_month)
    number = F.col("month_number").isin([m.month for m in p.months])
    files = delivered_files(spark, folder).where(number).collect()  # one row per file of the period
    by_header = defaultdict(list)
    for file in files:
        header = tuple(spark.read.options(**_QUOTED).csv(file["path"]).columns)
        missing = [c for c in EXPORT_COLUMNS if c not in header]
        if missing:
            raise SchemaMismatch(f"{file['path']}: missing {missing}")
        by_header[header].append(file["path"])

    part = lambda i: F.regexp_extract("_metadata.file_path", DELIVERED_FILE, i)
    dated = F.filter(F.array(*map(F.lit, p.months)), lambda m: F.month(m) == month_from_name(part(2)))
    level = F.when(part(3) == model.LEVEL_TO_SUPPLIER[model.SMALL], model.SMALL).otherwise(model.MID)
    loaded = spark.createDataFrame([], LOADED_SCHEMA)
    for header, paths in by_header.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = spark.read.schema(schema).options(**_QUOTED, enforceSchema=False).csv(paths)
        loaded = loaded.unionByName(
            rows.select(
                part(1).cast("long").alias("delivery_id"),
                level.alias("area_level"),
                F.element_at(dated, 1).alias("month"),
                normalise_area_code("area_id").alias("area_id"),
                *[parse_measure(c).alias(c) for c in model.MEASURE_COLUMNS],
                F.col("num_transactions").try_cast("long").alias("num_transactions"),
            )
        )
    return loaded


def read_supplier_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The supplier's area lookup CSV (upper-case headers) with our lower-case column names.

    A lookup without district codes gets NULL ``lad15cd``.
    """
    raw = spark.read.option("header", True).csv(path)
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            (F.col(cols[f.name]) if f.name in cols else F.lit(None).cast("string")).alias(f.name)
            for f in model.AREA_LOOKUP_SCHEMA.fields
        ]
    )


def write_monthly_files(current: DataFrame, out_dir: str) -> None:
    """Write current rows as CSV with a header, one folder per level and month; NULL is an empty field.

    Doubles are written in Java's shortest round-trip form, so they read
    back to the same values.
    """
    rows = current.select("area_level", "month", *EXPORT_COLUMNS)
    (
        rows.hint("rebalance", "area_level", "month")
        .write.mode("errorifexists")
        .partitionBy("area_level", "month")
        .option("header", True)
        .option("nullValue", "")
        .csv(out_dir)
    )


def read_monthly_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read exported monthly files back, level and month from the folder names."""
    df = spark.read.schema(EXPORT_READ_SCHEMA).option("header", True).option("enforceSchema", False).csv(out_dir)
    return df.select("area_level", "month", *EXPORT_COLUMNS)
