"""Analyses per district, region and category, built from small-area rows.

A small area's district is the district code on its current row for
that month.  Every job aggregates the long rows per district (or
category) first, with map-side partial aggregation, and only then joins,
ranks or windows the small aggregated result, so a district holding a
large share of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.months import period
from basketscope.operators.calendar import previous_month_value, with_month_trend
from basketscope.operators.ranking import COMPARE_DECIMALS, rank_top_k
from basketscope.plans import curation
from basketscope.sources import tables


def district_long(current: DataFrame, categories: Sequence[str] = model.CATEGORIES) -> DataFrame:
    """Small-level long rows with their row's district as ``district_code``."""
    small = current.where(F.col("area_level") == model.SMALL)
    return curation.long_rows(small, categories, keep=["lad15cd"]).withColumnRenamed("lad15cd", "district_code")


def district_monthly_totals(dlong: DataFrame) -> DataFrame:
    """Weight and number of reporting small areas per district, month and category.

    Long rows are unique per area, month and category, so counting rows
    counts distinct reporting areas without a distinct aggregate.
    """
    return dlong.groupBy("district_code", "month", "category").agg(
        F.sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("reporting_areas")
    )


def district_category_trend(dlong: DataFrame) -> DataFrame:
    """Monthly totals per district and category with the change from the previous calendar month."""
    totals = dlong.groupBy("district_code", "category", "month").agg(F.sum("weight").alias("total_weight"))
    trend = with_month_trend(totals, ["district_code", "category"])
    return trend.select("district_code", "category", "month", "total_weight", "delta", "direction")


def district_top_k_areas(dlong: DataFrame, k: int = 3) -> DataFrame:
    """The k small areas with the largest period totals in each district and category, ties kept."""
    totals = dlong.groupBy("district_code", "category", "area_id").agg(F.sum("weight").alias("total_weight"))
    ranked = rank_top_k(totals, ["district_code", "category"], "total_weight", k, "area_rank", COMPARE_DECIMALS)
    return ranked.select("district_code", "category", "area_id", "total_weight", "area_rank")


def hierarchy_rollup(dlong: DataFrame, lookup: DataFrame) -> DataFrame:
    """Period totals per category at small, mid, district and overall level in one grouping-sets pass."""
    parents = lookup.select(F.col("lsoa11cd").alias("area_id"), F.col("msoa11cd").alias("mid_id")).distinct()
    rows = dlong.join(parents, "area_id", "left").select(
        "category", "district_code", "mid_id", F.col("area_id").alias("small_id"), "weight"
    )
    sets = [
        ["category", "district_code", "mid_id", "small_id"],
        ["category", "district_code", "mid_id"],
        ["category", "district_code"],
        ["category"],
    ]
    grouped = rows.groupingSets(sets, "category", "district_code", "mid_id", "small_id").agg(
        F.grouping_id().alias("_gid"), F.sum("weight").alias("total_weight")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("small"))
        .when(F.col("_gid") == 1, F.lit("mid"))
        .when(F.col("_gid") == 3, F.lit("district"))
        .otherwise(F.lit("all"))
    )
    return grouped.select(
        level.alias("grouping_level"), "category", "district_code", "mid_id", "small_id", "total_weight"
    )


def category_share_by_district(dlong: DataFrame) -> DataFrame:
    """Each category's share of its district's period total over all twelve categories."""
    totals = dlong.groupBy("district_code", "category").agg(F.sum("weight").alias("total_weight"))
    district_total = F.sum("total_weight").over(Window.partitionBy("district_code"))
    return totals.withColumn("_all", district_total).select(
        "district_code", "category", "total_weight",
        F.when(F.col("_all") != 0, F.col("total_weight") / F.col("_all")).alias("share"),
    )


def region_category_totals(dlong: DataFrame, districts: DataFrame) -> DataFrame:
    """Monthly totals per region and category; districts outside the dimension are left out."""
    per_district = dlong.groupBy("district_code", "month", "category").agg(F.sum("weight").alias("_w"))
    regions = districts.select(F.col("lad15cd").alias("district_code"), "region_name")
    return (
        per_district.join(regions, "district_code")
        .groupBy("region_name", "month", "category")
        .agg(F.sum("_w").alias("total_weight"))
    )


def district_per_capita(dlong: DataFrame, districts: DataFrame) -> DataFrame:
    """Period weight per resident for every district of the dimension and every category."""
    totals = dlong.groupBy("district_code", "category").agg(F.sum("weight").alias("_w"))
    cats = F.array(*[F.lit(c) for c in model.CATEGORIES])
    grid = districts.select(
        F.col("lad15cd").alias("district_code"),
        F.col("lad15nm").alias("district_name"),
        "resident_population",
        F.explode(cats).alias("category"),
    )
    j = grid.join(totals, ["district_code", "category"], "left")
    total = F.coalesce("_w", F.lit(0.0))
    return j.select(
        "district_code", "district_name", "category", total.alias("total_weight"),
        F.try_divide(total, "resident_population").alias("weight_per_resident"),
    )


def district_rank_by_category(dlong: DataFrame) -> DataFrame:
    """Districts ranked by period total within each category, ties kept."""
    totals = dlong.groupBy("category", "district_code").agg(F.sum("weight").alias("total_weight"))
    w = Window.partitionBy("category").orderBy(F.round("total_weight", COMPARE_DECIMALS).desc())
    return totals.select("category", "district_code", "total_weight", F.rank().over(w).cast("int").alias("district_rank"))


def district_category_peak_month(dlong: DataFrame) -> DataFrame:
    """The month or months with the largest total per district and category."""
    totals = dlong.groupBy("district_code", "category", "month").agg(F.sum("weight").alias("total_weight"))
    peaks = rank_top_k(totals, ["district_code", "category"], "total_weight", 1, "_r", COMPARE_DECIMALS)
    return peaks.select("district_code", "category", "month", "total_weight")


def category_monthly_totals(dlong: DataFrame) -> DataFrame:
    return dlong.groupBy("category", "month").agg(F.sum("weight").alias("total_weight"))


def category_seasonality(dlong: DataFrame) -> DataFrame:
    """Mean of each calendar month's totals over the years, divided by the mean of all monthly totals."""
    totals = category_monthly_totals(dlong)
    by_month = totals.groupBy("category", F.month("month").alias("month_of_year")).agg(F.avg("total_weight").alias("_m"))
    overall = totals.groupBy("category").agg(F.avg("total_weight").alias("_all"))
    return by_month.join(overall, "category").select(
        "category", F.col("month_of_year").cast("int"), F.try_divide("_m", "_all").alias("seasonal_index")
    )


def year_over_year_category(dlong: DataFrame) -> DataFrame:
    """Each category's monthly total against the same month a year earlier."""
    totals = category_monthly_totals(dlong)
    j = totals.withColumn("prior_year_weight", previous_month_value("total_weight", ["category"], months=12))
    j = j.where(F.col("prior_year_weight").isNotNull())
    pct = F.when(F.col("prior_year_weight") != 0, 100 * (F.col("total_weight") - F.col("prior_year_weight")) / F.col("prior_year_weight"))
    return j.select("category", "month", "total_weight", "prior_year_weight", pct.alias("pct_change"))


def approx_distinct_active_areas(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of reporting small areas per district and month (HyperLogLog++).

    The sketch merges across tasks, so a busy district never needs its
    area codes in one place; ``rsd`` is the relative standard deviation.
    """
    small = current.where(F.col("area_level") == model.SMALL)
    return small.groupBy(F.col("lad15cd").alias("district_code"), "month").agg(
        F.approx_count_distinct("area_id", rsd).cast("double").alias("approx_areas")
    )


def district_basket_size(current: DataFrame) -> DataFrame:
    """Weight per purchase per district and month, from small areas.

    Only current rows with a known total weight and a known purchase
    count enter both sums, so the ratio compares like with like.
    ``reporting_areas`` counts those rows' areas.
    """
    measures = [F.col(c) for c in model.MEASURE_COLUMNS]
    row_total = F.when(F.coalesce(*measures).isNotNull(), sum(F.coalesce(m, F.lit(0.0)) for m in measures))
    small = current.where(F.col("area_level") == model.SMALL).select(
        F.col("lad15cd").alias("district_code"), "month", row_total.alias("_w"), F.col("num_transactions").alias("_tx")
    )
    known = small.where(F.col("_w").isNotNull() & F.col("_tx").isNotNull())
    agg = known.groupBy("district_code", "month").agg(
        F.sum("_w").alias("total_weight"), F.sum("_tx").alias("num_transactions"), F.count(F.lit(1)).alias("reporting_areas")
    )
    ratio = F.when(F.col("num_transactions") != 0, F.col("total_weight") / F.col("num_transactions"))
    return agg.select(
        "district_code", "month", "total_weight", "num_transactions", ratio.alias("weight_per_transaction"), "reporting_areas"
    )


def representativeness_scaled_totals(current: DataFrame) -> DataFrame:
    """Estimated sales to all residents per district, month and category.

    A small area's weight is divided by the share of its residents that hold
    a card.  Shares that are unknown, not above 0 or above 1 cannot be used:
    those weights are summed as ``unscaled_weight`` and stay out of the estimate.
    The twelve columns are summed before they become rows.
    """
    share = F.when((F.col("representativeness") > 0) & (F.col("representativeness") <= 1), F.col("representativeness"))

    def totals(category: str) -> Column:
        weight = F.col(model.measure_column(category))
        return F.struct(
            F.lit(category).alias("category"),
            F.sum(weight).alias("total_weight"),
            F.sum(weight / F.col("_share")).alias("estimated_weight"),
            F.coalesce(F.sum(F.when(F.col("_share").isNull(), weight)), F.lit(0.0)).alias("unscaled_weight"),
        )

    small = current.where(F.col("area_level") == model.SMALL).withColumn("_share", share)
    summed = small.groupBy(F.col("lad15cd").alias("district_code"), "month").agg(
        F.array(*[totals(c) for c in model.CATEGORIES]).alias("_totals")
    )
    return summed.select("district_code", "month", F.inline("_totals")).where(F.col("total_weight").isNotNull())


# -- jobs over a folder of tables -------------------------------------------------


def _dlong(spark: SparkSession, directory: str, year=None, start_month=None) -> DataFrame:
    p = period(year, start_month) if start_month is not None else None
    columns = ["lad15cd", *model.MEASURE_COLUMNS]
    return district_long(curation.read_level_current(spark, directory, model.SMALL, p, columns))


def district_monthly_totals_job(spark, directory):
    return district_monthly_totals(_dlong(spark, directory))


def district_category_trend_job(spark, directory):
    return district_category_trend(_dlong(spark, directory))


def district_top_k_areas_job(spark, directory, year=2022, start_month=1, k=3):
    return district_top_k_areas(_dlong(spark, directory, year, start_month), k)


def hierarchy_rollup_job(spark, directory, year=2022, start_month=1):
    return hierarchy_rollup(_dlong(spark, directory, year, start_month), tables.read_area_lookup(spark, directory))


def category_share_by_district_job(spark, directory, year=2022, start_month=1):
    return category_share_by_district(_dlong(spark, directory, year, start_month))


def region_category_totals_job(spark, directory):
    return region_category_totals(_dlong(spark, directory), tables.read_districts(spark, directory))


def district_per_capita_job(spark, directory, year=2022, start_month=1):
    return district_per_capita(_dlong(spark, directory, year, start_month), tables.read_districts(spark, directory))


def district_rank_by_category_job(spark, directory, year=2022, start_month=1):
    return district_rank_by_category(_dlong(spark, directory, year, start_month))


def district_category_peak_month_job(spark, directory):
    return district_category_peak_month(_dlong(spark, directory))


def category_seasonality_job(spark, directory):
    return category_seasonality(_dlong(spark, directory))


def year_over_year_category_job(spark, directory):
    return year_over_year_category(_dlong(spark, directory))


def representativeness_scaled_totals_job(spark, directory):
    columns = ["lad15cd", "representativeness", *model.MEASURE_COLUMNS]
    return representativeness_scaled_totals(curation.read_level_current(spark, directory, model.SMALL, columns=columns))


def district_basket_size_job(spark, directory):
    columns = ["lad15cd", "num_transactions", *model.MEASURE_COLUMNS]
    return district_basket_size(curation.read_level_current(spark, directory, model.SMALL, columns=columns))


def approx_distinct_active_areas_job(spark, directory):
    return approx_distinct_active_areas(curation.read_level_current(spark, directory, model.SMALL, columns=["lad15cd"]))


# -- reference SQL (DuckDB), for the default parameters ---------------------------

_CTES = curation.CURRENT_ROWS_CTES
_D = "SELECT lad15cd AS district_code, area_id, month, category, weight FROM long_rows WHERE area_level = 'small'"
_IN_PERIOD = "month >= DATE '2022-01-01' AND month < DATE '2022-04-01'"
_TREND = """
       round(t.total_weight, 6) - round(p.total_weight, 6) AS delta,
       CASE WHEN round(t.total_weight, 6) - round(p.total_weight, 6) > 0 THEN 'increase'
            WHEN round(t.total_weight, 6) - round(p.total_weight, 6) < 0 THEN 'decrease'
            WHEN round(t.total_weight, 6) - round(p.total_weight, 6) = 0 THEN 'flat' END AS direction"""

DISTRICT_MONTHLY_TOTALS_SQL = f"""
WITH {_CTES}
SELECT district_code, month, category, sum(weight) AS total_weight, count(DISTINCT area_id) AS reporting_areas
FROM ({_D}) GROUP BY 1, 2, 3
"""

DISTRICT_CATEGORY_TREND_SQL = f"""
WITH {_CTES},
tot AS (SELECT district_code, category, month, sum(weight) AS total_weight FROM ({_D}) GROUP BY 1, 2, 3)
SELECT t.district_code, t.category, t.month, t.total_weight, {_TREND}
FROM tot t LEFT JOIN tot p ON p.district_code = t.district_code AND p.category = t.category
                          AND p.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)
"""

DISTRICT_TOP_K_AREAS_SQL = f"""
WITH {_CTES},
t AS (SELECT district_code, category, area_id, sum(weight) AS total_weight FROM ({_D}) WHERE {_IN_PERIOD} GROUP BY 1, 2, 3)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY district_code, category ORDER BY round(total_weight, 6) DESC) AS INTEGER)
           AS area_rank FROM t)
WHERE area_rank <= 3
"""

HIERARCHY_ROLLUP_SQL = f"""
WITH {_CTES},
parents AS (SELECT DISTINCT lsoa11cd, msoa11cd FROM area_lookup),
r AS (
    SELECT d.category, d.district_code, p.msoa11cd AS mid_id, d.area_id AS small_id, d.weight
    FROM ({_D}) d LEFT JOIN parents p ON p.lsoa11cd = d.area_id WHERE d.{_IN_PERIOD}
)
SELECT 'small' AS grouping_level, category, district_code, mid_id, small_id, sum(weight) AS total_weight
FROM r GROUP BY category, district_code, mid_id, small_id
UNION ALL
SELECT 'mid', category, district_code, mid_id, NULL, sum(weight) FROM r GROUP BY category, district_code, mid_id
UNION ALL
SELECT 'district', category, district_code, NULL, NULL, sum(weight) FROM r GROUP BY category, district_code
UNION ALL
SELECT 'all', category, NULL, NULL, NULL, sum(weight) FROM r GROUP BY category
"""

CATEGORY_SHARE_BY_DISTRICT_SQL = f"""
WITH {_CTES},
t AS (SELECT district_code, category, sum(weight) AS total_weight FROM ({_D}) WHERE {_IN_PERIOD} GROUP BY 1, 2),
a AS (SELECT district_code, sum(total_weight) AS s FROM t GROUP BY 1)
SELECT t.district_code, t.category, t.total_weight, CASE WHEN a.s <> 0 THEN t.total_weight / a.s END AS share
FROM t JOIN a USING (district_code)
"""

REGION_CATEGORY_TOTALS_SQL = f"""
WITH {_CTES}
SELECT r.region_name, d.month, d.category, sum(d.weight) AS total_weight
FROM ({_D}) d JOIN districts r ON r.lad15cd = d.district_code
GROUP BY r.region_name, d.month, d.category
"""

DISTRICT_PER_CAPITA_SQL = f"""
WITH {_CTES},
t AS (SELECT district_code, category, sum(weight) AS w FROM ({_D}) WHERE {_IN_PERIOD} GROUP BY 1, 2),
grid AS (
    SELECT d.lad15cd, d.lad15nm, d.resident_population, c.category
    FROM districts d, (VALUES {", ".join(f"('{c}')" for c in model.CATEGORIES)}) AS c(category)
)
SELECT g.lad15cd AS district_code, g.lad15nm AS district_name, g.category, coalesce(t.w, 0.0) AS total_weight,
       coalesce(t.w, 0.0) / g.resident_population AS weight_per_resident
FROM grid g LEFT JOIN t ON t.district_code = g.lad15cd AND t.category = g.category
"""

DISTRICT_RANK_BY_CATEGORY_SQL = f"""
WITH {_CTES},
t AS (SELECT category, district_code, sum(weight) AS total_weight FROM ({_D}) WHERE {_IN_PERIOD} GROUP BY 1, 2)
SELECT category, district_code, total_weight,
       CAST(rank() OVER (PARTITION BY category ORDER BY round(total_weight, 6) DESC) AS INTEGER) AS district_rank
FROM t
"""

DISTRICT_CATEGORY_PEAK_MONTH_SQL = f"""
WITH {_CTES},
t AS (SELECT district_code, category, month, sum(weight) AS total_weight FROM ({_D}) GROUP BY 1, 2, 3)
SELECT district_code, category, month, total_weight FROM (
    SELECT *, rank() OVER (PARTITION BY district_code, category ORDER BY round(total_weight, 6) DESC) AS r FROM t)
WHERE r = 1
"""

CATEGORY_SEASONALITY_SQL = f"""
WITH {_CTES},
t AS (SELECT category, month, sum(weight) AS total_weight FROM ({_D}) GROUP BY 1, 2),
o AS (SELECT category, avg(total_weight) AS m FROM t GROUP BY 1)
SELECT t.category, CAST(month(t.month) AS INTEGER) AS month_of_year, avg(t.total_weight) / o.m AS seasonal_index
FROM t JOIN o USING (category) GROUP BY t.category, month(t.month), o.m
"""

YEAR_OVER_YEAR_CATEGORY_SQL = f"""
WITH {_CTES},
t AS (SELECT category, month, sum(weight) AS total_weight FROM ({_D}) GROUP BY 1, 2)
SELECT a.category, a.month, a.total_weight, b.total_weight AS prior_year_weight,
       CASE WHEN b.total_weight <> 0 THEN 100 * (a.total_weight - b.total_weight) / b.total_weight END AS pct_change
FROM t a JOIN t b ON b.category = a.category AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

REPRESENTATIVENESS_SCALED_TOTALS_SQL = f"""
WITH {_CTES},
shares AS (
    SELECT area_id, month, representativeness AS r, representativeness > 0 AND representativeness <= 1 AS usable
    FROM current_rows WHERE area_level = 'small'
)
SELECT lad15cd AS district_code, month, category, sum(weight) AS total_weight,
       sum(weight / r) FILTER (WHERE usable) AS estimated_weight,
       coalesce(sum(weight) FILTER (WHERE usable IS NOT TRUE), 0.0) AS unscaled_weight
FROM long_rows JOIN shares USING (area_id, month)
WHERE area_level = 'small' GROUP BY ALL
"""

_ROW_TOTAL = " + ".join(f"coalesce({c}, 0)" for c in model.MEASURE_COLUMNS)

DISTRICT_BASKET_SIZE_SQL = f"""
WITH {_CTES},
r AS (
    SELECT lad15cd AS district_code, month, num_transactions AS tx,
           CASE WHEN coalesce({", ".join(model.MEASURE_COLUMNS)}) IS NOT NULL THEN {_ROW_TOTAL} END AS w
    FROM current_rows WHERE area_level = 'small'
)
SELECT district_code, month, sum(w) AS total_weight, sum(tx) AS num_transactions,
       CASE WHEN sum(tx) <> 0 THEN sum(w) / sum(tx) END AS weight_per_transaction, count(*) AS reporting_areas
FROM r WHERE w IS NOT NULL AND tx IS NOT NULL GROUP BY district_code, month
"""
