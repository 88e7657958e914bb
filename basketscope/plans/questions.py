"""The quarterly questions on a run of three months.

For a start month, the questions are:

1. Did each category's sales across all areas rise or fall from month
   to month (``category_trend``), and which month was the peak
   (``peak_month``, ``peak_month_label``)?
2. Which mid area sold the most of each category in each month
   (``top_area_per_month``)?
3. Inside that area, which small area contributed the most
   (``top_child_of_top_area``)?
4. What did each month's best-selling area sell over the whole period
   (``top_area_total``)?
5. Which small area of a named district sold the most over the period
   (``district_top_area``)?
6. What did all mid areas of a named district sell over the period
   (``district_total``)?

``quarter_sales_report`` answers all six as one table.  Columns named in
``by`` tell several sets of rows apart; each set is answered on its own.

The functions take the long rows (``curation.long_rows``) already cut to
the period and categories.  Small and mid rows are never added together:
Q1, Q2, Q4 and Q6 use mid rows, Q3 and Q5 small rows.  Districts are
matched by a case-sensitive prefix of the trimmed district name, every
matching district is pooled, and district membership always goes
through *distinct* codes in a semi join, so a mid area with many small
areas is never counted more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.months import month_name, period, plain_number
from basketscope.operators.calendar import with_month_trend
from basketscope.operators.hierarchy import district_mid_areas, district_small_areas, parent_child_pairs
from basketscope.operators.ranking import COMPARE_DECIMALS, rank_top_k
from basketscope.plans import curation
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir


def _level(long: DataFrame, level: str) -> DataFrame:
    return long.where(F.col("area_level") == level)


def category_list(spark: SparkSession, categories: Sequence[str]) -> DataFrame:
    """A one-column table of the given categories (at most twelve rows)."""
    unknown = sorted(set(categories) - set(model.CATEGORIES))
    if unknown:
        raise ValueError(f"unknown categories {unknown}; known: {model.CATEGORIES}")
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in categories]).cast("array<string>")).alias("category"))


def monthly_totals(long: DataFrame, level: str = model.MID, by: Sequence[str] = ()) -> DataFrame:
    """Total weight per category and month at one level."""
    return _level(long, level).groupBy(*by, "category", "month").agg(F.sum("weight").alias("total_weight"))


def category_trend(long: DataFrame, level: str = model.MID, by: Sequence[str] = ()) -> DataFrame:
    """Q1: monthly totals per category with the change from the previous calendar month."""
    trend = with_month_trend(monthly_totals(long, level, by), [*by, "category"])
    return trend.select(*by, "category", "month", "total_weight", "delta", "direction")


def peak_month(long: DataFrame, level: str = model.MID, by: Sequence[str] = ()) -> DataFrame:
    """Q1: the month or months with the largest total of each category."""
    peaks = rank_top_k(monthly_totals(long, level, by), [*by, "category"], "total_weight", 1, "_r", COMPARE_DECIMALS)
    return peaks.select(*by, "category", "month", "total_weight")


def peak_month_label(long: DataFrame, level: str = model.MID) -> DataFrame:
    """Q1 as text, e.g. 'Jan 9.5, Feb 9.5': every tied peak month in calendar order."""
    entries = peak_month(long, level).select(
        "category", F.struct("month", F.concat_ws(" ", month_name("month"), plain_number("total_weight", 2)).alias("entry")).alias("e")
    )
    # At most one entry per month of the period per category: a bounded list.
    grouped = entries.groupBy("category").agg(F.sort_array(F.collect_list("e")).alias("es"))
    return grouped.select("category", F.array_join(F.transform("es", lambda x: x["entry"]), ", ").alias("peak_label"))


def top_area_per_month(long: DataFrame, level: str = model.MID, k: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Q2: the k best-selling areas per category and month, ties kept."""
    rows = _level(long, level).select(*by, "category", "month", "area_id", "weight")
    ranked = rank_top_k(rows, [*by, "category", "month"], "weight", k, "area_rank")
    return ranked.select(*by, "category", "month", "area_id", "weight", "area_rank")


def _top_children(small: DataFrame, winners: DataFrame, lookup: DataFrame, by: Sequence[str]) -> DataFrame:
    """Q3 for the areas of ``winners``, the rows of ``top_area_per_month``."""
    keys = [*by, "category", "month"]
    children = winners.select(*keys, F.col("area_id").alias("mid_id")).join(parent_child_pairs(lookup), "mid_id")
    small = _level(small, model.SMALL).select(*keys, F.col("area_id").alias("small_id"), "weight")
    candidates = children.join(small, [*keys, "small_id"])
    best = rank_top_k(candidates, [*keys, "mid_id"], "weight", 1, "_r")
    return best.select(*keys, "mid_id", "small_id", "weight")


def _period_totals(mid: DataFrame, winners: DataFrame, by: Sequence[str]) -> DataFrame:
    """Q4 for the areas of ``winners``, the rows of ``top_area_per_month``."""
    keys = [*by, "category", "area_id"]
    won = _level(mid, model.MID).join(winners.select(*keys).distinct(), keys, "left_semi")
    totals = won.groupBy(*keys).agg(F.sum("weight").alias("total_weight"))
    return totals.select(*by, "category", F.col("area_id").alias("mid_id"), "total_weight")


def top_child_of_top_area(small: DataFrame, mid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Q3: inside each month's winning mid area, the small area with the largest weight.

    ``small`` and ``mid`` are long rows holding at least that level; rows of the other are ignored.
    """
    return _top_children(small, top_area_per_month(mid), lookup, ())


def top_area_total(long: DataFrame) -> DataFrame:
    """Q4: period total of every mid area that won at least one month of a category."""
    return _period_totals(long, top_area_per_month(long), ())


def district_top_area(
    long: DataFrame, lookup: DataFrame, prefix: str = "Ash", k: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Q5: the k small areas of the named districts with the largest period totals."""
    areas = district_small_areas(lookup, prefix)
    small = _level(long, model.SMALL).select(*by, "category", F.col("area_id").alias("small_id"), "weight")
    totals = small.join(areas, "small_id", "left_semi").groupBy(*by, "category", "small_id").agg(
        F.sum("weight").alias("total_weight")
    )
    ranked = rank_top_k(totals, [*by, "category"], "total_weight", k, "area_rank", COMPARE_DECIMALS)
    return ranked.select(*by, "category", "small_id", "total_weight", "area_rank")


def district_total(
    long: DataFrame,
    lookup: DataFrame,
    prefix: str = "Richlow",
    categories: Sequence[str] = model.DEFAULT_CATEGORIES,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Q6: period total of all mid areas of the named districts per category, 0.0 when none.

    With ``runs``, each of its few rows is answered on its own.
    """
    by = runs.columns if runs else []
    areas = district_mid_areas(lookup, prefix)
    mid = _level(long, model.MID).select(*by, "category", F.col("area_id").alias("mid_id"), "weight")
    totals = mid.join(areas, "mid_id", "left_semi").groupBy(*by, "category").agg(F.sum("weight").alias("total_weight"))
    asked = category_list(long.sparkSession, categories)
    asked = asked.join(F.broadcast(runs)) if runs else asked
    return asked.join(totals, [*by, "category"], "left").select(
        *by, "category", F.coalesce("total_weight", F.lit(0.0)).alias("total_weight")
    )


REPORT_COLUMNS = ["question", "category", "month", "area_id", "value"]


def quarter_sales_report(
    long: DataFrame,
    lookup: DataFrame,
    q5_prefix: str = "Ash",
    q6_prefix: str = "Richlow",
    categories: Sequence[str] = model.DEFAULT_CATEGORIES,
    winners: DataFrame | None = None,
    runs: DataFrame | None = None,
) -> DataFrame:
    """All six answers as rows of (question, category, month, area_id, value).

    ``winners`` may hold the rows of ``top_area_per_month`` if they are known already.  ``runs`` lists sets
    of rows that are reported side by side: ``long`` has its columns too, and so has the result.
    """
    null_date = F.lit(None).cast("date")
    null_text = F.lit(None).cast("string")
    by = runs.columns if runs else []
    winners = top_area_per_month(long, by=by) if winners is None else winners

    def part(df: DataFrame, label: str, month, area, value: str) -> DataFrame:
        return df.select(
            *by,
            F.lit(label).alias("question"),
            "category",
            month.alias("month"),
            area.alias("area_id"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        part(category_trend(long, by=by), "q1_trend", F.col("month"), null_text, "total_weight"),
        part(peak_month(long, by=by), "q1_peak", F.col("month"), null_text, "total_weight"),
        part(winners, "q2", F.col("month"), F.col("area_id"), "weight"),
        part(_top_children(long, winners, lookup, by), "q3", F.col("month"), F.col("small_id"), "weight"),
        part(_period_totals(long, winners, by), "q4", null_date, F.col("mid_id"), "total_weight"),
        part(district_top_area(long, lookup, q5_prefix, 1, by), "q5", null_date, F.col("small_id"), "total_weight"),
        part(district_total(long, lookup, q6_prefix, categories, runs), "q6", null_date, null_text, "total_weight"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def write_report(
    long: DataFrame, lookup: DataFrame, root: str, out_path: str, runs: DataFrame | None = None, **parameters
) -> DataFrame:
    """Write the report on ``long`` to ``out_path`` and read it back.

    The long rows are curated once: they are first written under ``root`` by level, so that each part of
    the report reads the level it needs, and so are the winning areas, which three parts share.
    """
    spark = long.sparkSession
    by = runs.columns if runs else []
    long.write.partitionBy("area_level").parquet(f"{root}/long")
    long = spark.read.schema(long.schema).parquet(f"{root}/long")
    top_area_per_month(long, by=by).write.parquet(f"{root}/winners")
    report = quarter_sales_report(long, lookup, winners=spark.read.parquet(f"{root}/winners"), runs=runs, **parameters)
    report.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select(*by, *REPORT_COLUMNS)


def period_files(deliveries: DataFrame, year: int = 2022, start_month: int = 1) -> DataFrame:
    """The deliveries of the three months from ``start_month``/``year``, both levels, every sequence.

    File names carry no year, so the delivery's month decides.
    """
    p = period(year, start_month)
    return deliveries.where(p.contains("month")).select(
        p.index("month").alias("period_index"), "month", "area_level", "delivery_id", "file_name", "delivery_seq"
    )


# -- jobs over a folder of tables -------------------------------------------------


def period_long(
    spark: SparkSession, directory: str, year: int, start_month: int, categories: Sequence[str], level: str | None = None
) -> DataFrame:
    """Long rows of the period and categories; only the period's months are read."""
    return curation.read_long(spark, directory, period(year, start_month), categories, level)


def category_trend_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES):
    return category_trend(period_long(spark, directory, year, start_month, categories, model.MID))


def peak_month_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES):
    return peak_month(period_long(spark, directory, year, start_month, categories, model.MID))


def peak_month_label_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES):
    return peak_month_label(period_long(spark, directory, year, start_month, categories, model.MID))


def top_area_per_month_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES, k=1):
    return top_area_per_month(period_long(spark, directory, year, start_month, categories, model.MID), model.MID, k)


def top_child_of_top_area_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES):
    small, mid = (period_long(spark, directory, year, start_month, categories, level) for level in (model.SMALL, model.MID))
    return top_child_of_top_area(small, mid, tables.read_area_lookup(spark, directory))


def top_area_total_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES):
    return top_area_total(period_long(spark, directory, year, start_month, categories, model.MID))


def district_top_area_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES, prefix="Ash", k=1):
    long = period_long(spark, directory, year, start_month, categories, model.SMALL)
    return district_top_area(long, tables.read_area_lookup(spark, directory), prefix, k)


def district_total_job(spark, directory, year=2022, start_month=1, categories=model.DEFAULT_CATEGORIES, prefix="Richlow"):
    long = period_long(spark, directory, year, start_month, categories, model.MID)
    return district_total(long, tables.read_area_lookup(spark, directory), prefix, categories)


def period_files_job(spark, directory, year=2022, start_month=1):
    return period_files(tables.read_deliveries(spark, directory), year, start_month)


def quarter_sales_report_job(
    spark,
    directory,
    out_path=None,
    year=2022,
    start_month=1,
    categories=model.DEFAULT_CATEGORIES,
    q5_prefix="Ash",
    q6_prefix="Richlow",
):
    """Answer the six questions for one start month and write the report table.

    Only the period's three months of both levels and the lookup are read.
    """
    root = new_work_dir(spark, "quarter_sales_report")
    long = period_long(spark, directory, year, start_month, categories)
    lookup = tables.read_area_lookup(spark, directory)
    chosen = {"q5_prefix": q5_prefix, "q6_prefix": q6_prefix, "categories": categories}
    return write_report(long, lookup, root, out_path or f"{root}/report", **chosen)


# -- reference SQL (DuckDB), for the default parameters ---------------------------

_CTES = curation.CURRENT_ROWS_CTES
_IN_PERIOD = "month >= DATE '2022-01-01' AND month < DATE '2022-04-01'"
_IN_CATEGORIES = "category IN ('eggs', 'fruit_veg', 'grains')"
_PERIOD_LONG = f"""
period_long AS (SELECT * FROM long_rows WHERE {_IN_PERIOD} AND {_IN_CATEGORIES}),
mid_totals AS (
    SELECT category, month, sum(weight) AS total_weight FROM period_long
    WHERE area_level = 'mid' GROUP BY category, month
),
q2 AS (
    SELECT category, month, area_id, weight, area_rank FROM (
        SELECT category, month, area_id, weight,
               CAST(rank() OVER (PARTITION BY category, month ORDER BY weight DESC) AS INTEGER) AS area_rank
        FROM period_long WHERE area_level = 'mid')
    WHERE area_rank <= 1
)"""

CATEGORY_TREND_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG}
SELECT t.category, t.month, t.total_weight,
       round(t.total_weight, 6) - round(p.total_weight, 6) AS delta,
       CASE WHEN round(t.total_weight, 6) - round(p.total_weight, 6) > 0 THEN 'increase'
            WHEN round(t.total_weight, 6) - round(p.total_weight, 6) < 0 THEN 'decrease'
            WHEN round(t.total_weight, 6) - round(p.total_weight, 6) = 0 THEN 'flat' END AS direction
FROM mid_totals t
LEFT JOIN mid_totals p ON p.category = t.category AND p.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)
"""

PEAK_MONTH_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG}
SELECT category, month, total_weight FROM (
    SELECT *, rank() OVER (PARTITION BY category ORDER BY round(total_weight, 6) DESC) AS r FROM mid_totals)
WHERE r = 1
"""

PEAK_MONTH_LABEL_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG},
peaks AS (
    SELECT category, month, total_weight FROM (
        SELECT *, rank() OVER (PARTITION BY category ORDER BY round(total_weight, 6) DESC) AS r FROM mid_totals)
    WHERE r = 1
)
SELECT category,
       string_agg(strftime(month, '%b') || ' ' || rtrim(rtrim(printf('%.2f', round(total_weight, 2)), '0'), '.'), ', '
                  ORDER BY month) AS peak_label
FROM peaks GROUP BY category
"""

TOP_AREA_PER_MONTH_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG}
SELECT * FROM q2
"""

TOP_CHILD_OF_TOP_AREA_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG},
pairs AS (SELECT DISTINCT msoa11cd AS mid_id, lsoa11cd AS small_id FROM area_lookup),
candidates AS (
    SELECT w.category, w.month, w.area_id AS mid_id, s.area_id AS small_id, s.weight
    FROM q2 w
    JOIN pairs p ON p.mid_id = w.area_id
    JOIN period_long s ON s.area_level = 'small' AND s.area_id = p.small_id
                      AND s.category = w.category AND s.month = w.month
)
SELECT category, month, mid_id, small_id, weight FROM (
    SELECT *, rank() OVER (PARTITION BY category, month, mid_id ORDER BY weight DESC) AS r FROM candidates)
WHERE r = 1
"""

TOP_AREA_TOTAL_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG}
SELECT l.category, l.area_id AS mid_id, sum(l.weight) AS total_weight
FROM period_long l
WHERE l.area_level = 'mid' AND (l.category, l.area_id) IN (SELECT category, area_id FROM q2)
GROUP BY l.category, l.area_id
"""

DISTRICT_TOP_AREA_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG},
district_areas AS (
    SELECT DISTINCT lsoa11cd FROM area_lookup WHERE starts_with({curation.sql_trim('lad15nm')}, 'Ash')
),
totals AS (
    SELECT category, area_id AS small_id, sum(weight) AS total_weight FROM period_long
    WHERE area_level = 'small' AND area_id IN (SELECT lsoa11cd FROM district_areas)
    GROUP BY category, area_id
)
SELECT category, small_id, total_weight, area_rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY round(total_weight, 6) DESC) AS INTEGER) AS area_rank
    FROM totals)
WHERE area_rank <= 1
"""

DISTRICT_TOTAL_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG},
district_mids AS (
    SELECT DISTINCT msoa11cd FROM area_lookup WHERE starts_with({curation.sql_trim('lad15nm')}, 'Richlow')
),
totals AS (
    SELECT category, sum(weight) AS total_weight FROM period_long
    WHERE area_level = 'mid' AND area_id IN (SELECT msoa11cd FROM district_mids)
    GROUP BY category
)
SELECT c.category, coalesce(t.total_weight, 0.0) AS total_weight
FROM (VALUES ('eggs'), ('fruit_veg'), ('grains')) AS c(category)
LEFT JOIN totals t USING (category)
"""

PERIOD_FILES_SQL = """
SELECT CAST(date_diff('month', DATE '2022-01-01', month) + 1 AS INTEGER) AS period_index,
       month, area_level, delivery_id, file_name, delivery_seq
FROM deliveries WHERE month >= DATE '2022-01-01' AND month < DATE '2022-04-01'
"""

QUARTER_SALES_REPORT_SQL = f"""
WITH {_CTES}, {_PERIOD_LONG},
pairs AS (SELECT DISTINCT msoa11cd AS mid_id, lsoa11cd AS small_id FROM area_lookup),
q1_trend AS (
    SELECT 'q1_trend' AS question, category, month, CAST(NULL AS VARCHAR) AS area_id, total_weight AS value
    FROM mid_totals
),
q1_peak AS (
    SELECT 'q1_peak' AS question, category, month, CAST(NULL AS VARCHAR) AS area_id, total_weight AS value FROM (
        SELECT *, rank() OVER (PARTITION BY category ORDER BY round(total_weight, 6) DESC) AS r FROM mid_totals)
    WHERE r = 1
),
q3 AS (
    SELECT 'q3' AS question, category, month, small_id AS area_id, weight AS value FROM (
        SELECT w.category, w.month, w.area_id AS mid_id, s.area_id AS small_id, s.weight,
               rank() OVER (PARTITION BY w.category, w.month, w.area_id ORDER BY s.weight DESC) AS r
        FROM q2 w JOIN pairs p ON p.mid_id = w.area_id
        JOIN period_long s ON s.area_level = 'small' AND s.area_id = p.small_id
                          AND s.category = w.category AND s.month = w.month)
    WHERE r = 1
),
q4 AS (
    SELECT 'q4' AS question, l.category, CAST(NULL AS DATE) AS month, l.area_id, sum(l.weight) AS value
    FROM period_long l
    WHERE l.area_level = 'mid' AND (l.category, l.area_id) IN (SELECT category, area_id FROM q2)
    GROUP BY l.category, l.area_id
),
q5 AS (
    SELECT 'q5' AS question, category, CAST(NULL AS DATE) AS month, area_id, total_weight AS value FROM (
        SELECT category, area_id, sum(weight) AS total_weight,
               rank() OVER (PARTITION BY category ORDER BY round(sum(weight), 6) DESC) AS r
        FROM period_long
        WHERE area_level = 'small' AND area_id IN (
            SELECT lsoa11cd FROM area_lookup WHERE starts_with({curation.sql_trim('lad15nm')}, 'Ash'))
        GROUP BY category, area_id)
    WHERE r = 1
),
q6 AS (
    SELECT 'q6' AS question, c.category, CAST(NULL AS DATE) AS month, CAST(NULL AS VARCHAR) AS area_id,
           coalesce(t.total_weight, 0.0) AS value
    FROM (VALUES ('eggs'), ('fruit_veg'), ('grains')) AS c(category)
    LEFT JOIN (
        SELECT category, sum(weight) AS total_weight FROM period_long
        WHERE area_level = 'mid' AND area_id IN (
            SELECT msoa11cd FROM area_lookup WHERE starts_with({curation.sql_trim('lad15nm')}, 'Richlow'))
        GROUP BY category) t USING (category)
)
SELECT * FROM q1_trend
UNION ALL SELECT * FROM q1_peak
UNION ALL SELECT 'q2' AS question, category, month, area_id, weight AS value FROM q2
UNION ALL SELECT * FROM q3
UNION ALL SELECT * FROM q4
UNION ALL SELECT * FROM q5
UNION ALL SELECT * FROM q6
"""
