"""Questions asked in SQL over the relations ``sales`` and ``areas``.

``ask`` answers any SQL text.  ``mid_area_shares`` writes the text of the
default question: what part of its district's sales each mid area makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketscope import model
from basketscope.functions.months import period
from basketscope.plans import curation
from basketscope.sources.views import register_views


def mid_area_shares(year: int = 2022, start_month: int = 1, categories: Sequence[str] = model.DEFAULT_CATEGORIES) -> str:
    """SQL for each mid area's share of its district's small-area sales in three months."""
    unknown = sorted(set(categories) - set(model.CATEGORIES))
    if unknown or not categories:
        raise ValueError(f"unknown or no categories {unknown}; known: {model.CATEGORIES}")
    p = period(year, start_month)
    return f"""
        SELECT district_code, mid_id, category, sum(weight) AS total_weight,
               try_divide(sum(weight), sum(sum(weight)) OVER (PARTITION BY district_code, category)) AS share
        FROM sales JOIN areas ON small_id = area_id
        WHERE area_level = 'small' AND month >= DATE '{p.start}' AND month < DATE '{p.end}'
          AND category IN ({", ".join(f"'{c}'" for c in categories)})
        GROUP BY district_code, mid_id, category
    """


def ask(spark: SparkSession, directory: str, text: str | None = None) -> DataFrame:
    """The result of one SQL text over the session views ``sales`` and ``areas`` of ``directory``."""
    register_views(spark, directory)
    return spark.sql(text or mid_area_shares())


# -- reference SQL (DuckDB), for the default question -----------------------------

MID_AREA_SHARES_SQL = f"""
WITH {curation.CURRENT_ROWS_CTES},
areas AS ({curation.LOAD_AREA_LOOKUP_SQL}),
totals AS (
    SELECT a.district_code, a.mid_id, l.category, sum(l.weight) AS total_weight
    FROM long_rows l JOIN areas a ON a.small_id = l.area_id
    WHERE l.area_level = 'small' AND l.month >= DATE '2022-01-01' AND l.month < DATE '2022-04-01'
      AND l.category IN ('eggs', 'fruit_veg', 'grains')
    GROUP BY ALL
),
districts AS (SELECT district_code, category, sum(total_weight) AS whole FROM totals GROUP BY ALL)
SELECT district_code, mid_id, category, total_weight, CASE WHEN whole <> 0 THEN total_weight / whole END AS share
FROM totals JOIN districts USING (district_code, category)
"""
