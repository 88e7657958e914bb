"""Area hierarchy operators over the lookup.

All of them return *distinct* codes and are used through semi joins, so
a mid area with many small areas never repeats sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscope.functions.measures import strip_edges


def district_name_matches(prefix: str):
    """Lookup rows whose district name, trimmed, starts with ``prefix`` (case-sensitive)."""
    return strip_edges("lad15nm").startswith(prefix)


def district_small_areas(lookup: DataFrame, prefix: str) -> DataFrame:
    """Distinct small codes (``small_id``) of all districts whose name starts with ``prefix``."""
    return lookup.where(district_name_matches(prefix)).select(F.col("lsoa11cd").alias("small_id")).distinct()


def district_mid_areas(lookup: DataFrame, prefix: str) -> DataFrame:
    """Distinct mid codes (``mid_id``) of all districts whose name starts with ``prefix``."""
    return lookup.where(district_name_matches(prefix)).select(F.col("msoa11cd").alias("mid_id")).distinct()


def parent_child_pairs(lookup: DataFrame) -> DataFrame:
    """Distinct (mid_id, small_id) pairs; repeated lookup rows add nothing."""
    return lookup.select(F.col("msoa11cd").alias("mid_id"), F.col("lsoa11cd").alias("small_id")).distinct()


def level_codes(lookup: DataFrame) -> DataFrame:
    """Distinct lookup codes per level: (area_level, area_id)."""
    small = lookup.select(F.lit("small").alias("area_level"), F.col("lsoa11cd").alias("area_id"))
    mid = lookup.select(F.lit("mid").alias("area_level"), F.col("msoa11cd").alias("area_id"))
    return small.unionByName(mid).distinct()
