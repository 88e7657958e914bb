"""Writing a period of current figures back out in the supplier's layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketscope import model
from basketscope.functions.months import period
from basketscope.plans import curation
from basketscope.sources.supplier_csv import read_monthly_files, write_monthly_files
from basketscope.sources.workspace import new_work_dir


def monthly_file_export(current: DataFrame, out_dir: str) -> DataFrame:
    """Write ``current`` as monthly CSV folders and return the files read back."""
    write_monthly_files(current, out_dir)
    return read_monthly_files(current.sparkSession, out_dir)


def monthly_file_export_job(spark: SparkSession, directory: str, out_dir: str | None = None, year=2022, start_month=1):
    """Export the period's current rows of both levels from ``directory``; return the files read back."""
    current = curation.read_current(spark, directory, period(year, start_month))
    return monthly_file_export(current, out_dir or new_work_dir(spark, "monthly_files"))


# -- reference SQL (DuckDB), for the default period -------------------------------

MONTHLY_FILE_EXPORT_SQL = f"""
WITH {curation.CURRENT_ROWS_CTES}
SELECT area_level, month, area_id, {", ".join(model.MEASURE_COLUMNS)}, num_transactions
FROM current_rows WHERE month >= DATE '2022-01-01' AND month < DATE '2022-04-01'
"""
