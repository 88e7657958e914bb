"""From delivered rows to the current table, its long form and the clean lookup.

* ``union_area_levels``: raw rows of both levels stacked by column name,
  tagged with their level, nothing merged.
* ``curate_monthly_sales``: one current row per level, area and month.
  Codes are trimmed and upper-cased; the row with the latest
  ``loaded_at`` wins (then the largest ``delivery_id``, then the largest
  raw code), so restatements replace earlier figures and copies
  collapse.  Measure text becomes doubles, unreadable text NULL.
* ``sales_long``: the current table unpivoted to one row per level,
  area, month and category with a known weight.
* ``load_area_lookup``: one clean row per small area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.measures import NUMBER_PATTERN, normalise_area_code, parse_measure, strip_edges
from basketscope.functions.months import Period
from basketscope.operators.latest import latest_per_key
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir

RAW_COLUMNS = [f.name for f in model.RAW_SALES_SCHEMA.fields]
_KEY_AND_ORDER = ["area_level", "area_id", "month", "delivery_id", "loaded_at"]


def tag_level(raw: DataFrame, level: str) -> DataFrame:
    """Raw rows with their ``area_level`` in front, columns bound by name."""
    return raw.select(F.lit(level).alias("area_level"), *[F.col(c) for c in RAW_COLUMNS])


def union_area_levels(small_raw: DataFrame, mid_raw: DataFrame) -> DataFrame:
    """Every raw row of both levels, unchanged, tagged 'small' or 'mid'."""
    return tag_level(small_raw, model.SMALL).unionByName(tag_level(mid_raw, model.MID))


def normalised_rows(tagged_raw: DataFrame) -> DataFrame:
    """Tagged raw rows keyed by the normalised code, raw code kept as ``raw_area_id``."""
    return tagged_raw.withColumnRenamed("area_id", "raw_area_id").withColumn(
        "area_id", normalise_area_code("raw_area_id")
    )


def parse_measures(df: DataFrame) -> DataFrame:
    """Replace each measure text column by its parsed double."""
    return df.withColumns({c: parse_measure(c) for c in model.MEASURE_COLUMNS})


def current_rows(tagged_raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current row per level, normalised area and month, measures parsed.

    ``columns`` limits the current-row columns carried through the
    choice of the latest row, so the scan reads only those (plus the key
    and ordering columns).  Rows equal in the ordering columns are
    copies, so the choice does not depend on the columns carried.
    """
    wanted = set(model.CURRENT_COLUMNS if columns is None else columns) | set(_KEY_AND_ORDER)
    keep = [c for c in model.CURRENT_COLUMNS if c in wanted]
    keyed = normalised_rows(tagged_raw).select(*[c for c in keep if c != "area_id"], "area_id", "raw_area_id")
    latest = latest_per_key(
        keyed,
        keys=["area_level", "area_id", "month"],
        order=["loaded_at", "delivery_id", "raw_area_id"],
    )
    measures = [c for c in model.MEASURE_COLUMNS if c in keep]
    return latest.withColumns({c: parse_measure(c) for c in measures}).select(*keep)


def curate_monthly_sales(small_raw: DataFrame, mid_raw: DataFrame) -> DataFrame:
    """The current, typed table of both levels: one row per level, area and month."""
    return current_rows(union_area_levels(small_raw, mid_raw))


def long_rows(current: DataFrame, categories: Sequence[str] = model.CATEGORIES, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot current rows to (level, area, month, category, weight), NULL weights dropped.

    ``keep`` names extra current-row columns to carry along, such as the
    row's district code.  The unpivot is an ``Expand`` within the same
    stage, with no shuffle.
    """
    ids = ["area_level", "area_id", "month", *keep]
    wide = current.select(*ids, *[F.col(model.measure_column(c)).alias(c) for c in categories])
    melted = wide.unpivot(ids, list(categories), "category", "weight")
    return melted.where(F.col("weight").isNotNull())


def sales_long(current: DataFrame) -> DataFrame:
    """Long rows of every category with a known weight."""
    return long_rows(current).select(*model.LONG_COLUMNS)


def load_area_lookup(lookup: DataFrame, check: bool = True) -> DataFrame:
    """One clean row per small area of the lookup.

    Names lose surrounding white space but keep case, inner spaces and
    accents; codes are copied as given.  With ``check``, a small area
    listed under two mid areas or two districts raises ``ValueError``.
    """
    if check:
        from basketscope.plans.quality import hierarchy_conflicts

        bad = hierarchy_conflicts(lookup).where(F.col("code_level") == model.SMALL).limit(5).collect()
        if bad:
            raise ValueError(f"small areas with more than one parent in the lookup: {[tuple(r) for r in bad]}")
    clean = lookup.select(
        F.col("lsoa11cd").alias("small_id"),
        F.col("msoa11cd").alias("mid_id"),
        strip_edges("lsoa11nm").alias("small_name"),
        strip_edges("msoa11nm").alias("mid_name"),
        F.col("lad15cd").alias("district_code"),
        strip_edges("lad15nm").alias("district_name"),
    )
    return clean.dropDuplicates(["small_id"])


# -- jobs over a folder of tables -------------------------------------------------


def read_current(spark: SparkSession, directory: str, period: Period | None = None) -> DataFrame:
    """Current rows of both levels read from ``directory``, optionally for one period."""
    return curate_monthly_sales(
        tables.read_small(spark, directory, period), tables.read_mid(spark, directory, period)
    )


def read_long(
    spark: SparkSession,
    directory: str,
    period: Period | None = None,
    categories: Sequence[str] = model.CATEGORIES,
    level: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Long rows read from ``directory``, cut to a period, categories and level.

    Only the level asked for is scanned; the month range reaches the scan.
    """
    columns = [*keep, *[model.measure_column(c) for c in categories]]
    if level == model.SMALL:
        current = current_rows(tag_level(tables.read_small(spark, directory, period), model.SMALL), columns)
    elif level == model.MID:
        current = current_rows(tag_level(tables.read_mid(spark, directory, period), model.MID), columns)
    else:
        both = union_area_levels(tables.read_small(spark, directory, period), tables.read_mid(spark, directory, period))
        current = current_rows(both, columns)
    return long_rows(current, categories, keep)


def read_level_current(
    spark: SparkSession, directory: str, level: str, period: Period | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Current rows of one level only, optionally limited to some columns."""
    reader = tables.read_small if level == model.SMALL else tables.read_mid
    return current_rows(tag_level(reader(spark, directory, period), level), columns)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a table as Parquet, one folder per value of ``partition_by``.

    The ``rebalance`` hint clusters rows on the partition columns so each
    folder is written by few tasks instead of every task writing a small
    file into every folder, and lets adaptive execution split a large
    folder (one busy month) over several tasks rather than one.
    """
    df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def curate_monthly_sales_job(spark: SparkSession, directory: str, out_path: str | None = None) -> DataFrame:
    """Curate both levels from ``directory``, write the table partitioned by level and month, read it back.

    A file that lacks a column, or has another type for it, raises ``SchemaMismatch``.
    """
    for name in ("grocery_small", "grocery_mid"):
        tables.check_every_file(spark, tables.table_path(directory, name), model.RAW_SALES_SCHEMA)
    out_path = out_path or new_work_dir(spark, "curate_monthly_sales")
    write_partitioned(read_current(spark, directory), out_path, ["area_level", "month"])
    return spark.read.parquet(out_path).select(*model.CURRENT_COLUMNS)


def sales_long_job(spark: SparkSession, directory: str, out_path: str | None = None) -> DataFrame:
    """Write the long table partitioned by month and read it back."""
    out_path = out_path or new_work_dir(spark, "sales_long")
    write_partitioned(sales_long(read_current(spark, directory)), out_path, ["month"])
    return spark.read.parquet(out_path).select(*model.LONG_COLUMNS)


def load_area_lookup_job(spark: SparkSession, directory: str, out_path: str | None = None) -> DataFrame:
    """Check and clean the lookup from ``directory``, write it, read it back."""
    clean = load_area_lookup(tables.read_area_lookup(spark, directory))
    out_path = out_path or new_work_dir(spark, "load_area_lookup")
    clean.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def union_area_levels_job(spark: SparkSession, directory: str) -> DataFrame:
    """Raw rows of both levels from ``directory`` stacked and tagged by level."""
    return union_area_levels(tables.read_small(spark, directory), tables.read_mid(spark, directory))


# -- reference SQL (DuckDB) -------------------------------------------------------
#
# The same results stated in DuckDB SQL over the tables registered as views
# under their names, used to check the jobs.  CURRENT_ROWS_CTES defines the
# common table expressions ``current_rows`` and ``long_rows``; the query
# constants of the other modules build on it.

def sql_trim(expr: str) -> str:
    """DuckDB: remove surrounding white space."""
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def sql_parse(expr: str) -> str:
    """DuckDB: measure text to double, NULL unless a finite decimal number."""
    t = sql_trim(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


_PARSED = ",\n           ".join(f"{sql_parse(c)} AS {c}" for c in model.MEASURE_COLUMNS)
_CATEGORY_ALIASES = ", ".join(f"{model.measure_column(c)} AS {c}" for c in model.CATEGORIES)

CURRENT_ROWS_CTES = f"""
tagged AS (
    SELECT 'small' AS area_level, * FROM grocery_small
    UNION ALL BY NAME
    SELECT 'mid' AS area_level, * FROM grocery_mid
),
ranked AS (
    SELECT *, upper({sql_trim('area_id')}) AS norm_area_id,
           row_number() OVER (PARTITION BY area_level, upper({sql_trim('area_id')}), month
                              ORDER BY loaded_at DESC, delivery_id DESC, area_id DESC) AS rn
    FROM tagged
),
current_rows AS (
    SELECT area_level, norm_area_id AS area_id, month, lad15cd,
           {_PARSED},
           num_transactions, area_sq_km, representativeness, num_customers, delivery_id,
           timezone('UTC', loaded_at) AS loaded_at
    FROM ranked WHERE rn = 1
),
long_rows AS (
    SELECT area_level, area_id, month, lad15cd, category, weight
    FROM (UNPIVOT (SELECT area_level, area_id, month, lad15cd, {_CATEGORY_ALIASES} FROM current_rows)
          ON {", ".join(model.CATEGORIES)} INTO NAME category VALUE weight)
    WHERE weight IS NOT NULL
)"""

CURATE_MONTHLY_SALES_SQL = f"""
WITH {CURRENT_ROWS_CTES}
SELECT {", ".join(model.CURRENT_COLUMNS)} FROM current_rows
"""

SALES_LONG_SQL = f"""
WITH {CURRENT_ROWS_CTES}
SELECT area_level, area_id, month, category, weight FROM long_rows
"""

UNION_AREA_LEVELS_SQL = f"""
SELECT area_level, area_id, month, delivery_id, timezone('UTC', loaded_at) AS loaded_at, lad15cd,
       {", ".join(model.MEASURE_COLUMNS)}, num_transactions, num_customers, area_sq_km, representativeness
FROM (SELECT 'small' AS area_level, * FROM grocery_small UNION ALL BY NAME SELECT 'mid' AS area_level, * FROM grocery_mid)
"""

LOAD_AREA_LOOKUP_SQL = f"""
SELECT DISTINCT lsoa11cd AS small_id, msoa11cd AS mid_id, {sql_trim('lsoa11nm')} AS small_name,
       {sql_trim('msoa11nm')} AS mid_name, lad15cd AS district_code, {sql_trim('lad15nm')} AS district_name
FROM area_lookup
"""
