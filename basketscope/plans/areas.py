"""Analyses per area: trends, baskets, extremes, rankings and the area hierarchy.

Windows here partition by area (and category), so each window partition
holds one row per month.  Extremes over a whole level (maxima, outliers)
are computed as an aggregate joined back to the rows, never as a window
over the whole level, so a busy level or month never lands in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.months import TREND_EPOCH, Period, months_since, parse_month, period
from basketscope.operators.calendar import calendar_window, previous_month_value
from basketscope.operators.hierarchy import district_small_areas, parent_child_pairs, district_name_matches
from basketscope.operators.ranking import COMPARE_DECIMALS, number_rows, rank_top_k
from basketscope.functions.measures import strip_edges
from basketscope.plans import curation
from basketscope.plans.questions import category_list
from basketscope.sources import tables


def _small(long: DataFrame) -> DataFrame:
    return long.where(F.col("area_level") == model.SMALL)


def _mid(long: DataFrame) -> DataFrame:
    return long.where(F.col("area_level") == model.MID)


def rolling_three_month_totals(long: DataFrame) -> DataFrame:
    """Trailing three-calendar-month sum per small area and category."""
    rows = _small(long).select("area_id", "category", "month", "weight")
    w = calendar_window(["area_id", "category"], -2, 0)
    return rows.select(
        "area_id",
        "category",
        "month",
        F.sum("weight").over(w).alias("rolling_weight"),
        F.count("weight").over(w).cast("int").alias("months_in_window"),
    )


def area_month_over_month(long: DataFrame) -> DataFrame:
    """Change of each small area's weight from the previous calendar month."""
    rows = _small(long).select("area_id", "category", "month", "weight")
    prev = rows.withColumn("prev_weight", previous_month_value("weight", ["area_id", "category"]))
    change = F.col("weight") - F.col("prev_weight")
    return prev.select(
        "area_id",
        "category",
        "month",
        "weight",
        "prev_weight",
        change.alias("change"),
        F.when(F.col("prev_weight") != 0, 100 * change / F.col("prev_weight")).alias("pct_change"),
    )


def area_trend_slope(long: DataFrame, epoch: dt.date = TREND_EPOCH) -> DataFrame:
    """Least-squares slope of weight on months since ``epoch``, per small area and category.

    Computed from five running sums, so it is one partial aggregation.
    """
    rows = _small(long).select("area_id", "category", "weight", months_since(epoch).cast("double").alias("t"))
    agg = rows.groupBy("area_id", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("weight").alias("sw"),
        F.sum(F.col("t") * F.col("weight")).alias("stw"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    n = F.col("n")
    slope = (n * F.col("stw") - F.col("st") * F.col("sw")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    return agg.where(n >= 2).select(
        "area_id", "category", slope.alias("slope"), n.cast("int").alias("n_months"), (F.col("sw") / n).alias("mean_weight")
    )


def weight_per_transaction(current: DataFrame) -> DataFrame:
    """Total weight of all twelve categories per purchase, per area and month, both levels."""
    measures = [F.col(c) for c in model.MEASURE_COLUMNS]
    total = F.when(F.coalesce(*measures).isNotNull(), sum(F.coalesce(m, F.lit(0.0)) for m in measures))
    tx = F.col("num_transactions")
    return current.select(
        "area_level",
        "area_id",
        "month",
        total.alias("total_weight"),
        tx,
    ).withColumn("weight_per_transaction", F.when(tx != 0, F.col("total_weight") / tx))


def category_mix_per_area(long: DataFrame) -> DataFrame:
    """Each category's share of a small area's total over all months."""
    totals = _small(long).groupBy("area_id", "category").agg(F.sum("weight").alias("total_weight"))
    area_total = F.sum("total_weight").over(Window.partitionBy("area_id"))
    shares = totals.withColumn("_area_total", area_total)
    return shares.where(F.col("_area_total") != 0).select(
        "area_id", "category", "total_weight", (F.col("total_weight") / F.col("_area_total")).alias("share")
    )


def area_outliers(long: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Area-months more than ``threshold`` population standard deviations from their month's mean."""
    keys = ["area_level", "category", "month"]
    stats = long.groupBy(*keys).agg(F.avg("weight").alias("_mean"), F.stddev_pop("weight").alias("_sd"))
    # At most 2 levels x 12 categories rows per calendar month, whatever the
    # number of areas: bounded, so broadcast rather than shuffle the long
    # rows on a handful of keys.
    j = long.join(F.broadcast(stats.where(F.col("_sd") > 0)), keys)
    z = (F.col("weight") - F.col("_mean")) / F.col("_sd")
    return j.where(F.abs(F.col("weight") - F.col("_mean")) > threshold * F.col("_sd")).select(
        "area_level", "area_id", "category", "month", "weight", z.alias("z_score")
    )


def area_best_month(long: DataFrame) -> DataFrame:
    """Each area's largest weight per category, its earliest month and how many months reached it."""
    keys = ["area_level", "area_id", "category"]
    w = Window.partitionBy(*keys)
    at_max = long.withColumn("_max", F.max("weight").over(w)).where(F.col("weight") == F.col("_max"))
    return at_max.groupBy(*keys).agg(
        F.max("weight").alias("max_weight"), F.min("month").alias("best_month"), F.count(F.lit(1)).alias("months_at_max")
    )


def category_max(long: DataFrame) -> DataFrame:
    """Largest weight of each category at each level over all months."""
    return long.groupBy("area_level", "category").agg(F.max("weight").alias("max_weight"))


def rows_at_category_max(long: DataFrame) -> DataFrame:
    """Every area-month holding the largest weight of its level and category."""
    # One row per level and category (at most 24): bounded, so broadcast.
    maxima = category_max(long)
    j = long.join(F.broadcast(maxima), ["area_level", "category"])
    return j.where(F.col("weight") == F.col("max_weight")).select("area_level", "category", "area_id", "month", "weight")


def top_two_values(long: DataFrame, k: int = 2) -> DataFrame:
    """The k largest distinct mid-level weights per category, with every area-month holding them."""
    rows = _mid(long).select("category", "area_id", "month", "weight")
    ranked = rank_top_k(rows, ["category"], "weight", k, "value_rank", dense=True)
    return ranked.select("category", "value_rank", "area_id", "month", "weight")


def value_frequency(long: DataFrame) -> DataFrame:
    """How often each exact small-area weight occurs per category, most frequent first."""
    counts = _small(long).groupBy("category", "weight").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.desc("row_count"), F.asc("weight"), F.asc("category"))


def areas_by_weight(long: DataFrame, month: dt.date, category: str = "eggs") -> DataFrame:
    """All small areas for one month and category numbered by weight, largest first.

    Ties on weight are broken by area code (binary order), so positions
    are unique.  Numbering is distributed (see ``number_rows``).
    """
    rows = _small(long).where((F.col("month") == F.lit(month)) & (F.col("category") == category))
    rows = rows.select("area_id", "weight")
    numbered = number_rows(rows, [F.desc("weight"), F.asc("area_id")])
    return numbered.select("area_id", "weight", "position")


def top_k_areas_per_category(long: DataFrame, k: int = 10) -> DataFrame:
    """The k small areas with the largest totals nationwide per category, ties kept."""
    totals = _small(long).groupBy("category", "area_id").agg(F.sum("weight").alias("total_weight"))
    ranked = rank_top_k(totals, ["category"], "total_weight", k, "area_rank", COMPARE_DECIMALS)
    return ranked.select("category", "area_id", "total_weight", "area_rank")


def district_max(long: DataFrame, lookup: DataFrame, prefix: str = "Ash") -> DataFrame:
    """Largest single small-area weight in the named districts per category, 0.0 when none."""
    areas = district_small_areas(lookup, prefix).withColumnRenamed("small_id", "area_id")
    maxima = _small(long).join(areas, "area_id", "left_semi").groupBy("category").agg(F.max("weight").alias("max_weight"))
    cats = category_list(long.sparkSession, model.CATEGORIES)
    return cats.join(maxima, "category", "left").select("category", F.coalesce("max_weight", F.lit(0.0)).alias("max_weight"))


def _three_months(current: DataFrame, p: Period) -> DataFrame:
    """Mid-level current rows of the period with the month's position 1..n."""
    return current.where((F.col("area_level") == model.MID) & p.contains("month")).withColumn("_i", p.index("month"))


def unchanged_areas(current: DataFrame, p: Period, categories: Sequence[str] = model.DEFAULT_CATEGORIES) -> DataFrame:
    """Mid areas whose chosen category figures were identical and known in every month of the period."""
    rows = _three_months(current, p)
    aggs = [F.count(F.lit(1)).alias("_months")]
    conds = [F.col("_months") == p.length]
    for c in categories:
        m = model.measure_column(c)
        aggs += [F.count(m).alias(f"_n_{c}"), F.min(m).alias(m), F.max(m).alias(f"_max_{c}")]
        conds += [F.col(f"_n_{c}") == p.length, F.col(m) == F.col(f"_max_{c}")]
    grouped = rows.groupBy("area_id").agg(*aggs)
    keep = conds[0]
    for c in conds[1:]:
        keep = keep & c
    return grouped.where(keep).select("area_id", *[model.measure_column(c) for c in categories])


def months_side_by_side(current: DataFrame, p: Period, categories: Sequence[str] = model.DEFAULT_CATEGORIES) -> DataFrame:
    """One row per mid area present in every month of the period, months as columns."""
    rows = _three_months(current, p)
    cols = []
    for c in categories:
        for i in range(1, p.length + 1):
            cols.append(F.max(F.when(F.col("_i") == i, F.col(model.measure_column(c)))).alias(f"{c}_m{i}"))
    grouped = rows.groupBy("area_id").agg(F.count(F.lit(1)).alias("_months"), *cols)
    return grouped.where(F.col("_months") == p.length).drop("_months")


def children_of_area(
    small: DataFrame, mid: DataFrame, lookup: DataFrame, month: dt.date, category: str = "eggs"
) -> DataFrame:
    """For one month and category, each lookup small area's weight next to its mid area's own weight."""
    sel = (F.col("month") == F.lit(month)) & (F.col("category") == category)
    small = _small(small).where(sel).select(F.col("area_id").alias("small_id"), F.col("weight").alias("small_weight"))
    mid = _mid(mid).where(sel).select(F.col("area_id").alias("mid_id"), F.col("weight").alias("mid_weight"))
    pairs = parent_child_pairs(lookup).join(small, "small_id")
    return pairs.join(mid, "mid_id", "left").select("mid_id", "small_id", "small_weight", "mid_weight")


def level_reconciliation(small: DataFrame, mid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each lookup mid area's own weight against the sum of its small areas, per month and category."""
    pairs = parent_child_pairs(lookup)
    small = _small(small).select(F.col("area_id").alias("small_id"), "month", "category", "weight")
    child = small.join(pairs, "small_id").groupBy("mid_id", "month", "category").agg(F.sum("weight").alias("child_total"))
    mids = pairs.select("mid_id").distinct()
    own = (
        _mid(mid)
        .select(F.col("area_id").alias("mid_id"), "month", "category", F.col("weight").alias("mid_weight"))
        .join(mids, "mid_id", "left_semi")
    )
    j = child.join(own, ["mid_id", "month", "category"], "full")
    return j.select(
        "mid_id", "month", "category", "child_total", "mid_weight",
        F.round(F.col("mid_weight") - F.col("child_total"), COMPARE_DECIMALS).alias("difference"),
    )


def mid_area_children(lookup: DataFrame) -> DataFrame:
    """Distinct mid areas with their number of distinct small areas and districts."""
    return lookup.groupBy(F.col("msoa11cd").alias("mid_id")).agg(
        F.count_distinct("lsoa11cd").alias("small_areas"), F.count_distinct("lad15cd").alias("districts")
    )


def district_prefix_areas(lookup: DataFrame, prefix: str = "Ash") -> DataFrame:
    """All small and mid codes of the districts whose trimmed name starts with ``prefix``."""
    rows = lookup.where(district_name_matches(prefix)).withColumn("_name", strip_edges("lad15nm"))
    both = rows.select(F.lit(model.SMALL).alias("area_level"), F.col("lsoa11cd").alias("area_id"), "_name").unionByName(
        rows.select(F.lit(model.MID).alias("area_level"), F.col("msoa11cd").alias("area_id"), "_name")
    )
    return both.groupBy("area_level", "area_id").agg(F.min("_name").alias("district_name"))


def approx_area_weight_quantiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of weights per level, category and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so it
    aggregates partially on each task; relative rank error is about
    1 / ``accuracy``.
    """
    q = F.percentile_approx("weight", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = long.groupBy("area_level", "category", "month").agg(q.alias("_q"))
    return agg.select(
        "area_level", "category", "month",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


def area_density_sales(current: DataFrame, p: Period) -> DataFrame:
    """Period weight per square kilometre for each small area and category.

    The area's size is the mean ``area_sq_km`` of its current rows in the
    period; density is NULL when that is unknown or zero, so dense urban
    areas and large rural ones can be compared on equal terms.
    """
    small = current.where((F.col("area_level") == model.SMALL) & p.contains("month"))
    size = small.groupBy("area_id").agg(F.avg("area_sq_km").alias("area_sq_km"))
    totals = curation.long_rows(small).groupBy("area_id", "category").agg(F.sum("weight").alias("total_weight"))
    j = totals.join(size, "area_id", "left")
    density = F.when(F.col("area_sq_km") != 0, F.col("total_weight") / F.col("area_sq_km"))
    return j.select("area_id", "category", "total_weight", "area_sq_km", density.alias("weight_per_sq_km"))


# -- jobs over a folder of tables -------------------------------------------------

def _all_small(spark, directory):
    return curation.read_long(spark, directory, level=model.SMALL)


def rolling_three_month_totals_job(spark, directory):
    return rolling_three_month_totals(_all_small(spark, directory))


def area_month_over_month_job(spark, directory):
    return area_month_over_month(_all_small(spark, directory))


def area_trend_slope_job(spark, directory):
    return area_trend_slope(_all_small(spark, directory))


def weight_per_transaction_job(spark, directory):
    return weight_per_transaction(curation.read_current(spark, directory))


def category_mix_per_area_job(spark, directory):
    return category_mix_per_area(_all_small(spark, directory))


def area_outliers_job(spark, directory):
    return area_outliers(curation.read_long(spark, directory))


def area_best_month_job(spark, directory):
    return area_best_month(curation.read_long(spark, directory))


def category_max_job(spark, directory):
    return category_max(curation.read_long(spark, directory))


def rows_at_category_max_job(spark, directory):
    return rows_at_category_max(curation.read_long(spark, directory))


def top_two_values_job(spark, directory):
    return top_two_values(curation.read_long(spark, directory, level=model.MID))


def value_frequency_job(spark, directory):
    return value_frequency(_all_small(spark, directory))


def areas_by_weight_job(spark, directory, month="2022-01", category="eggs"):
    m = parse_month(month)
    long = curation.read_long(spark, directory, Period(m, 1), [category], model.SMALL)
    return areas_by_weight(long, m, category)


def top_k_areas_per_category_job(spark, directory, year=2022, start_month=1, k=10):
    long = curation.read_long(spark, directory, period(year, start_month), level=model.SMALL)
    return top_k_areas_per_category(long, k)


def district_max_job(spark, directory, year=2022, start_month=1, prefix="Ash"):
    long = curation.read_long(spark, directory, period(year, start_month), level=model.SMALL)
    return district_max(long, tables.read_area_lookup(spark, directory), prefix)


def unchanged_areas_job(spark, directory, year=2022, start_month=1):
    p = period(year, start_month)
    columns = [model.measure_column(c) for c in model.DEFAULT_CATEGORIES]
    return unchanged_areas(curation.read_level_current(spark, directory, model.MID, p, columns), p)


def months_side_by_side_job(spark, directory, year=2022, start_month=1):
    p = period(year, start_month)
    columns = [model.measure_column(c) for c in model.DEFAULT_CATEGORIES]
    return months_side_by_side(curation.read_level_current(spark, directory, model.MID, p, columns), p)


def area_density_sales_job(spark, directory, year=2022, start_month=1):
    p = period(year, start_month)
    columns = ["area_sq_km", *model.MEASURE_COLUMNS]
    return area_density_sales(curation.read_level_current(spark, directory, model.SMALL, p, columns), p)


def children_of_area_job(spark, directory, month="2022-01", category="eggs"):
    m = parse_month(month)
    small, mid = (curation.read_long(spark, directory, Period(m, 1), [category], level) for level in (model.SMALL, model.MID))
    return children_of_area(small, mid, tables.read_area_lookup(spark, directory), m, category)


def level_reconciliation_job(spark, directory):
    small, mid = (curation.read_long(spark, directory, level=level) for level in (model.SMALL, model.MID))
    return level_reconciliation(small, mid, tables.read_area_lookup(spark, directory))


def mid_area_children_job(spark, directory):
    return mid_area_children(tables.read_area_lookup(spark, directory))


def district_prefix_areas_job(spark, directory, prefix="Ash"):
    return district_prefix_areas(tables.read_area_lookup(spark, directory), prefix)


def approx_area_weight_quantiles_job(spark, directory):
    return approx_area_weight_quantiles(curation.read_long(spark, directory))


# -- reference SQL (DuckDB), for the default parameters ---------------------------

_CTES = curation.CURRENT_ROWS_CTES
_SMALL = "SELECT * FROM long_rows WHERE area_level = 'small'"
_MID = "SELECT * FROM long_rows WHERE area_level = 'mid'"
_IN_PERIOD = "month >= DATE '2022-01-01' AND month < DATE '2022-04-01'"

ROLLING_THREE_MONTH_TOTALS_SQL = f"""
WITH {_CTES}, s AS ({_SMALL})
SELECT a.area_id, a.category, a.month, sum(b.weight) AS rolling_weight, CAST(count(*) AS INTEGER) AS months_in_window
FROM s a JOIN s b ON b.area_id = a.area_id AND b.category = a.category
                 AND b.month <= a.month AND b.month >= CAST(a.month - INTERVAL 2 MONTH AS DATE)
GROUP BY a.area_id, a.category, a.month
"""

AREA_MONTH_OVER_MONTH_SQL = f"""
WITH {_CTES}, s AS ({_SMALL})
SELECT a.area_id, a.category, a.month, a.weight, p.weight AS prev_weight, a.weight - p.weight AS change,
       CASE WHEN p.weight <> 0 THEN 100 * (a.weight - p.weight) / p.weight END AS pct_change
FROM s a LEFT JOIN s p ON p.area_id = a.area_id AND p.category = a.category
                      AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

AREA_TREND_SLOPE_SQL = f"""
WITH {_CTES}, s AS (SELECT *, CAST(date_diff('month', DATE '2021-01-01', month) AS DOUBLE) AS t FROM ({_SMALL}))
SELECT area_id, category, regr_slope(weight, t) AS slope, CAST(count(*) AS INTEGER) AS n_months, avg(weight) AS mean_weight
FROM s GROUP BY area_id, category HAVING count(*) >= 2
"""

WEIGHT_PER_TRANSACTION_SQL = f"""
WITH {_CTES},
t AS (
    SELECT area_level, area_id, month, num_transactions,
           CASE WHEN coalesce({", ".join(model.MEASURE_COLUMNS)}) IS NOT NULL
                THEN {" + ".join(f"coalesce({c}, 0)" for c in model.MEASURE_COLUMNS)} END AS total_weight
    FROM current_rows
)
SELECT area_level, area_id, month, total_weight, num_transactions,
       CASE WHEN num_transactions <> 0 THEN total_weight / num_transactions END AS weight_per_transaction
FROM t
"""

CATEGORY_MIX_PER_AREA_SQL = f"""
WITH {_CTES},
t AS (SELECT area_id, category, sum(weight) AS total_weight FROM ({_SMALL}) GROUP BY area_id, category),
a AS (SELECT area_id, sum(total_weight) AS area_total FROM t GROUP BY area_id)
SELECT t.area_id, t.category, t.total_weight, t.total_weight / a.area_total AS share
FROM t JOIN a USING (area_id) WHERE a.area_total <> 0
"""

AREA_OUTLIERS_SQL = f"""
WITH {_CTES},
st AS (SELECT area_level, category, month, avg(weight) AS m, stddev_pop(weight) AS sd FROM long_rows GROUP BY 1, 2, 3)
SELECT l.area_level, l.area_id, l.category, l.month, l.weight, (l.weight - st.m) / st.sd AS z_score
FROM long_rows l JOIN st USING (area_level, category, month)
WHERE st.sd > 0 AND abs(l.weight - st.m) > 3 * st.sd
"""

AREA_BEST_MONTH_SQL = f"""
WITH {_CTES},
mx AS (SELECT area_level, area_id, category, max(weight) AS max_weight FROM long_rows GROUP BY 1, 2, 3)
SELECT l.area_level, l.area_id, l.category, mx.max_weight, min(l.month) AS best_month, count(*) AS months_at_max
FROM long_rows l JOIN mx USING (area_level, area_id, category)
WHERE l.weight = mx.max_weight
GROUP BY l.area_level, l.area_id, l.category, mx.max_weight
"""

CATEGORY_MAX_SQL = f"""
WITH {_CTES}
SELECT area_level, category, max(weight) AS max_weight FROM long_rows GROUP BY area_level, category
"""

ROWS_AT_CATEGORY_MAX_SQL = f"""
WITH {_CTES},
mx AS (SELECT area_level, category, max(weight) AS w FROM long_rows GROUP BY area_level, category)
SELECT l.area_level, l.category, l.area_id, l.month, l.weight
FROM long_rows l JOIN mx ON mx.area_level = l.area_level AND mx.category = l.category AND l.weight = mx.w
"""

TOP_TWO_VALUES_SQL = f"""
WITH {_CTES},
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY weight DESC) AS INTEGER) AS value_rank FROM ({_MID}))
SELECT category, value_rank, area_id, month, weight FROM r WHERE value_rank <= 2
"""

VALUE_FREQUENCY_SQL = f"""
WITH {_CTES}
SELECT category, weight, count(*) AS row_count FROM ({_SMALL})
GROUP BY category, weight ORDER BY row_count DESC, weight ASC, category ASC
"""

AREAS_BY_WEIGHT_SQL = f"""
WITH {_CTES}
SELECT area_id, weight, row_number() OVER (ORDER BY weight DESC, area_id ASC) AS position
FROM ({_SMALL}) WHERE month = DATE '2022-01-01' AND category = 'eggs'
"""

TOP_K_AREAS_PER_CATEGORY_SQL = f"""
WITH {_CTES},
t AS (SELECT category, area_id, sum(weight) AS total_weight FROM ({_SMALL}) WHERE {_IN_PERIOD} GROUP BY 1, 2)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY round(total_weight, 6) DESC) AS INTEGER) AS area_rank FROM t)
WHERE area_rank <= 10
"""

DISTRICT_MAX_SQL = f"""
WITH {_CTES},
m AS (
    SELECT category, max(weight) AS max_weight FROM ({_SMALL})
    WHERE {_IN_PERIOD} AND area_id IN (
        SELECT lsoa11cd FROM area_lookup WHERE starts_with({curation.sql_trim('lad15nm')}, 'Ash'))
    GROUP BY category
)
SELECT c.category, coalesce(m.max_weight, 0.0) AS max_weight
FROM (VALUES {", ".join(f"('{c}')" for c in model.CATEGORIES)}) AS c(category) LEFT JOIN m USING (category)
"""

_MID_PERIOD = f"SELECT * FROM current_rows WHERE area_level = 'mid' AND {_IN_PERIOD}"

UNCHANGED_AREAS_SQL = f"""
WITH {_CTES}
SELECT area_id, min(f_eggs_weight) AS f_eggs_weight, min(f_fruit_veg_weight) AS f_fruit_veg_weight,
       min(f_grains_weight) AS f_grains_weight
FROM ({_MID_PERIOD}) GROUP BY area_id
HAVING count(*) = 3 AND count(f_eggs_weight) = 3 AND count(f_fruit_veg_weight) = 3 AND count(f_grains_weight) = 3
   AND min(f_eggs_weight) = max(f_eggs_weight) AND min(f_fruit_veg_weight) = max(f_fruit_veg_weight)
   AND min(f_grains_weight) = max(f_grains_weight)
"""

_SIDE = ", ".join(
    f"max({model.measure_column(c)}) FILTER (WHERE month = DATE '2022-0{i}-01') AS {c}_m{i}"
    for c in model.DEFAULT_CATEGORIES
    for i in (1, 2, 3)
)
MONTHS_SIDE_BY_SIDE_SQL = f"""
WITH {_CTES}
SELECT area_id, {_SIDE} FROM ({_MID_PERIOD}) GROUP BY area_id HAVING count(*) = 3
"""

CHILDREN_OF_AREA_SQL = f"""
WITH {_CTES},
pairs AS (SELECT DISTINCT msoa11cd AS mid_id, lsoa11cd AS small_id FROM area_lookup),
s AS (SELECT area_id, weight FROM ({_SMALL}) WHERE month = DATE '2022-01-01' AND category = 'eggs'),
m AS (SELECT area_id, weight FROM ({_MID}) WHERE month = DATE '2022-01-01' AND category = 'eggs')
SELECT p.mid_id, p.small_id, s.weight AS small_weight, m.weight AS mid_weight
FROM pairs p JOIN s ON s.area_id = p.small_id LEFT JOIN m ON m.area_id = p.mid_id
"""

LEVEL_RECONCILIATION_SQL = f"""
WITH {_CTES},
pairs AS (SELECT DISTINCT msoa11cd AS mid_id, lsoa11cd AS small_id FROM area_lookup),
child AS (
    SELECT p.mid_id, s.month, s.category, sum(s.weight) AS child_total
    FROM ({_SMALL}) s JOIN pairs p ON p.small_id = s.area_id GROUP BY 1, 2, 3
),
own AS (
    SELECT area_id AS mid_id, month, category, weight AS mid_weight FROM ({_MID})
    WHERE area_id IN (SELECT mid_id FROM pairs)
)
SELECT coalesce(c.mid_id, o.mid_id) AS mid_id, coalesce(c.month, o.month) AS month,
       coalesce(c.category, o.category) AS category, c.child_total, o.mid_weight,
       round(o.mid_weight - c.child_total, 6) AS difference
FROM child c FULL JOIN own o ON o.mid_id = c.mid_id AND o.month = c.month AND o.category = c.category
"""

MID_AREA_CHILDREN_SQL = """
SELECT msoa11cd AS mid_id, count(DISTINCT lsoa11cd) AS small_areas, count(DISTINCT lad15cd) AS districts
FROM area_lookup GROUP BY msoa11cd
"""

DISTRICT_PREFIX_AREAS_SQL = f"""
WITH m AS (SELECT *, {curation.sql_trim('lad15nm')} AS name FROM area_lookup WHERE starts_with({curation.sql_trim('lad15nm')}, 'Ash'))
SELECT area_level, area_id, min(name) AS district_name FROM (
    SELECT 'small' AS area_level, lsoa11cd AS area_id, name FROM m
    UNION ALL SELECT 'mid', msoa11cd, name FROM m)
GROUP BY area_level, area_id
"""

AREA_DENSITY_SALES_SQL = f"""
WITH {_CTES},
sz AS (SELECT area_id, avg(area_sq_km) AS area_sq_km FROM current_rows WHERE area_level = 'small' AND {_IN_PERIOD} GROUP BY 1),
t AS (SELECT area_id, category, sum(weight) AS total_weight FROM ({_SMALL}) WHERE {_IN_PERIOD} GROUP BY 1, 2)
SELECT t.area_id, t.category, t.total_weight, sz.area_sq_km,
       CASE WHEN sz.area_sq_km <> 0 THEN t.total_weight / sz.area_sq_km END AS weight_per_sq_km
FROM t LEFT JOIN sz USING (area_id)
"""
