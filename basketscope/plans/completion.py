"""Completes the small areas' monthly series with figures worked out from their mid area.

A mid area's figure covers all its small areas, reporting or not.  So if just
one of them has no figure for a month and category, it sold what is left of
the mid area's figure after the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.plans import curation
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir


def fill_missing_area_figures(current: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per small area of ``areas``, month with any figure, and category, saying where its weight is from.

    ``areas`` is the clean lookup (``load_area_lookup``), ``current`` the current rows of both levels.
    ``source`` is 'reported', 'derived' or 'missing', and ``weight`` is NULL for the last.  The twelve
    categories stay side by side until the end, so that rows are shuffled once per area and month.
    """
    measures = model.MEASURE_COLUMNS
    months = current.where(F.coalesce(*measures).isNotNull()).select("month").distinct()  # one row per calendar month
    grid = areas.select(F.col("small_id").alias("area_id"), "mid_id").join(F.broadcast(months))
    small, mid = (current.where(F.col("area_level") == level).select("area_id", "month", *measures) for level in (model.SMALL, model.MID))
    mid = mid.select(F.col("area_id").alias("mid_id"), "month", F.struct(*measures).alias("whole"))
    rows = grid.join(small, ["area_id", "month"], "left").join(mid, ["mid_id", "month"], "left")

    siblings = Window.partitionBy("mid_id", "month")
    unknown = F.struct(*[F.count_if(F.col(c).isNull()).over(siblings).alias(c) for c in measures])
    known = F.struct(*[F.coalesce(F.sum(c).over(siblings), F.lit(0.0)).alias(c) for c in measures])
    rows = rows.select("*", unknown.alias("unknown"), known.alias("known"))

    def cell(category: str):
        c = model.measure_column(category)
        whole = F.col(f"whole.{c}")
        left = F.greatest(F.round(whole - F.col(f"known.{c}"), 6), F.lit(0.0)) + 0.0
        derived = F.when((F.col(f"unknown.{c}") == 1) & whole.isNotNull(), left)
        source = F.when(F.col(c).isNotNull(), "reported").when(derived.isNotNull(), "derived").otherwise("missing")
        return F.struct(F.lit(category).alias("category"), F.coalesce(F.col(c), derived).alias("weight"), source.alias("source"))

    return rows.select("area_id", "month", F.inline(F.array(*map(cell, model.CATEGORIES))))


def fill_missing_area_figures_job(spark: SparkSession, directory: str) -> DataFrame:
    areas = curation.load_area_lookup(tables.read_area_lookup(spark, directory))
    both = curation.union_area_levels(tables.read_small(spark, directory), tables.read_mid(spark, directory))
    # The months and both levels are read from the current rows, so those are written once.
    path = new_work_dir(spark, "current_rows")
    curation.current_rows(both, model.MEASURE_COLUMNS).write.parquet(path)
    return fill_missing_area_figures(spark.read.parquet(path), areas)


# -- reference SQL (DuckDB) -------------------------------------------------------

FILL_MISSING_AREA_FIGURES_SQL = f"""
WITH {curation.CURRENT_ROWS_CTES},
areas AS (SELECT DISTINCT lsoa11cd AS area_id, msoa11cd AS mid_id FROM area_lookup),
grid AS (
    SELECT * FROM areas, (SELECT DISTINCT month FROM long_rows), (SELECT unnest({model.CATEGORIES}) AS category)
),
cells AS (
    SELECT g.*, s.weight, m.weight AS whole,
           count(*) FILTER (s.weight IS NULL) OVER w AS unknown, coalesce(sum(s.weight) OVER w, 0) AS known
    FROM grid g
    LEFT JOIN long_rows s ON s.area_level = 'small' AND (s.area_id, s.month, s.category) = (g.area_id, g.month, g.category)
    LEFT JOIN long_rows m ON m.area_level = 'mid' AND (m.area_id, m.month, m.category) = (g.mid_id, g.month, g.category)
    WINDOW w AS (PARTITION BY g.mid_id, g.month, g.category)
)
SELECT area_id, month, category,
       CASE WHEN weight IS NOT NULL THEN weight
            WHEN unknown = 1 AND whole IS NOT NULL THEN greatest(round(whole - known, 6), 0) END AS weight,
       CASE WHEN weight IS NOT NULL THEN 'reported'
            WHEN unknown = 1 AND whole IS NOT NULL THEN 'derived' ELSE 'missing' END AS source
FROM cells
"""
