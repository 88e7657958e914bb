"""basketscope: Spark-native analytics for monthly grocery sales by area.

The library turns supplier deliveries of monthly, area-level grocery
figures into a clean current table, and answers questions about it:
category trends and peaks over a run of months, best-selling areas and
their top contributors, district totals, data-quality reports, and
incremental or streaming maintenance of the current table.

Every function takes and returns Spark DataFrames; the caller owns the
SparkSession.  Nothing is collected to the driver except bounded
metadata (the list of deliveries, a handful of partition counts).
"""

__version__ = "0.1.0"
