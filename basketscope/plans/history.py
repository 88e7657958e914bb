"""Every version of every area's monthly figures, with the time in which it was the current one.

A restatement doesn't replace a version but ends it, so any earlier report
can be reproduced: ``as_of`` gives the current table as it stood at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.operators.latest import latest_per_key
from basketscope.plans import curation
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir

KEY = ["area_level", "area_id", "month"]
HISTORY_COLUMNS = [*KEY, "valid_from", "valid_to", "delivery_id", "lad15cd", *model.MEASURE_COLUMNS, "num_transactions"]


def sales_version_history(small_raw: DataFrame, mid_raw: DataFrame) -> DataFrame:
    """One row per level, area, month and loading time; ``valid_to`` is NULL for the current version.

    Of rows loaded at the same time, the one counts that the current table would take.  A later
    delivery starts a version of its own even if its figures are the same.
    """
    raw = curation.normalised_rows(curation.union_area_levels(small_raw, mid_raw)).withColumnRenamed("loaded_at", "valid_from")
    kept = [c for c in HISTORY_COLUMNS if c != "valid_to"]
    versions = latest_per_key(raw.select(*kept, "raw_area_id"), [*KEY, "valid_from"], ["delivery_id", "raw_area_id"])
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return curation.parse_measures(versions.withColumn("valid_to", following)).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The versions that were current at ``time``: one row per level, area and month loaded by then."""
    return history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))


def sales_version_history_job(spark: SparkSession, directory: str, out_path: str | None = None) -> DataFrame:
    """Write the history of both levels by level and month, and read it back."""
    out_path = out_path or new_work_dir(spark, "sales_version_history")
    history = sales_version_history(tables.read_small(spark, directory), tables.read_mid(spark, directory))
    curation.write_partitioned(history, out_path, ["area_level", "month"])
    return spark.read.parquet(out_path).select(*HISTORY_COLUMNS)


# -- reference SQL (DuckDB) -------------------------------------------------------

SALES_VERSION_HISTORY_SQL = f"""
WITH raw AS (
    SELECT 'small' AS area_level, * FROM grocery_small UNION ALL BY NAME SELECT 'mid' AS area_level, * FROM grocery_mid
),
keyed AS (SELECT *, upper({curation.sql_trim('area_id')}) AS code FROM raw),
versions AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY area_level, code, month, loaded_at ORDER BY delivery_id DESC, area_id DESC) = 1
)
SELECT area_level, code AS area_id, month, timezone('UTC', loaded_at) AS valid_from,
       timezone('UTC', lead(loaded_at) OVER (PARTITION BY area_level, code, month ORDER BY loaded_at)) AS valid_to,
       delivery_id, lad15cd, {", ".join(f"{curation.sql_parse(c)} AS {c}" for c in model.MEASURE_COLUMNS)}, num_transactions
FROM versions
"""
