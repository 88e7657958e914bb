"""Exposing the curated tables to Spark SQL.

``register_views`` names the long rows ``sales``, the current rows
``current_sales`` and the clean lookup ``areas`` as session temporary
views, so analysts can ask their own questions in SQL over the same
curated data the jobs use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketscope.functions.months import Period


def register_views(spark: SparkSession, directory: str, period: Period | None = None, prefix: str = "") -> list[str]:
    """Register ``sales``, ``current_sales`` and ``areas`` (with an optional name prefix); return the names."""
    from basketscope.plans import curation
    from basketscope.sources import tables

    current = curation.read_current(spark, directory, period)
    views = {
        f"{prefix}current_sales": current,
        f"{prefix}sales": curation.sales_long(current),
        f"{prefix}areas": curation.load_area_lookup(tables.read_area_lookup(spark, directory), check=False),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
