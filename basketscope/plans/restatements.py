"""How restated deliveries changed the answers of the quarterly report.

A restatement is all deliveries that correct one month.  It can change the
report of the three periods that hold this month.  Each of these reports is
made twice, with and without the restatement's rows, and the answers compared.

All reports are made together.  The delivered rows are read once, and of each
area and month at most two rows are kept: the current one, and the one that
would be current if the current one's restatement had never come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.operators.latest import latest_per_key
from basketscope.plans import curation, questions
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir

RESTATED = 2
PERIOD_MONTHS = 3

KEY = ["area_level", "area_id", "month"]
ORDER = ["loaded_at", "delivery_id", "raw_area_id"]
RUN = ["restated_month", "period_start", "restated"]


def restatements(deliveries: DataFrame) -> DataFrame:
    """(``delivery_id``, ``restated_month``) of the deliveries that correct a month."""
    rows = deliveries.where(F.col("delivery_seq") == RESTATED)
    return rows.select("delivery_id", F.col("month").alias("restated_month")).distinct()


def report_runs(restated: DataFrame) -> DataFrame:
    """The reports to make (RUN): per restated month three periods, each with and without the restatement."""
    starts = F.transform(F.sequence(F.lit(1 - PERIOD_MONTHS), F.lit(0)), lambda n: F.add_months("restated_month", n))
    months = restated.select("restated_month").distinct()
    return months.select("*", F.explode(starts).alias("period_start")).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("restated"))


def rows_with_and_without(tagged_raw: DataFrame, restated: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per key the current row, and the row that would be current without that row's restatement.

    ``restated_month`` is the restatement that a current row is from, or the one that the other row stands in for.
    ``stand_in`` tells them apart.
    """
    raw = curation.normalised_rows(tagged_raw).select(*KEY, *ORDER, *measures)
    raw = raw.join(F.broadcast(restated), "delivery_id", "left")  # one row per delivered file
    latest = latest_per_key(raw, [*KEY, "restated_month"], ORDER)
    newest = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in ORDER])
    placed = latest.select(
        *KEY,
        *measures,
        F.row_number().over(newest).alias("place"),
        F.when(F.row_number().over(newest) == 1, F.col("restated_month")).otherwise(F.lag("restated_month").over(newest)).alias("from_month"),
    )
    kept = placed.where((F.col("place") == 1) | ((F.col("place") == 2) & F.col("from_month").isNotNull()))
    return kept.select(*KEY, *measures, F.col("from_month").alias("restated_month"), (F.col("place") == 2).alias("stand_in"))


def rows_of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows that each report is made on, with the columns of RUN."""
    end = F.add_months("run.period_start", PERIOD_MONTHS)
    in_period = (F.col("month") >= F.col("run.period_start")) & (F.col("month") < end)
    own = F.coalesce(F.col("rows.restated_month") == F.col("run.restated_month"), F.lit(False))
    counts = F.when(F.col("stand_in"), own & ~F.col("run.restated")).otherwise(F.col("run.restated") | ~own)
    kept = [F.col(f"rows.{c}") for c in rows.columns if c not in ("restated_month", "stand_in")]
    # Six runs per restated month.
    return rows.alias("rows").join(F.broadcast(runs.alias("run")), in_period & counts).select("run.*", *kept)


def changed_answers(reports: DataFrame) -> DataFrame:
    """The answers that only one report of a pair has, or whose values differ."""
    answer = ["restated_month", "period_start", "question", "category", "month", "area_id"]
    side = lambda restated: F.max(F.when(F.col("restated") == restated, F.col("value")))
    both = reports.groupBy(*answer).agg(side(False).alias("old_value"), side(True).alias("new_value"))
    return both.where(~F.round("old_value", 6).eqNullSafe(F.round("new_value", 6)))


def restatement_impact_on_questions(
    spark: SparkSession, directory: str, categories: Sequence[str] = model.DEFAULT_CATEGORIES
) -> DataFrame:
    """One row per restated month, period and answer of the quarterly report that the restatement changed."""
    restated = restatements(tables.read_deliveries(spark, directory))
    runs = report_runs(restated)
    starts = [r.period_start for r in runs.select("period_start").distinct().collect()]  # three per restated month
    touched = F.lit(False)
    for start in starts:
        touched = touched | F.col("month").between(F.lit(start), F.add_months(F.lit(start), PERIOD_MONTHS - 1))
    small, mid = (read(spark, directory).where(touched) for read in (tables.read_small, tables.read_mid))
    measures = [model.measure_column(c) for c in categories]
    rows = rows_of_runs(rows_with_and_without(curation.union_area_levels(small, mid), restated, measures), runs)
    parsed = rows.withColumns({c: curation.parse_measure(c) for c in measures})
    long = curation.long_rows(parsed, categories, RUN)
    root = new_work_dir(spark, "restatement_impact")
    reports = questions.write_report(
        long, tables.read_area_lookup(spark, directory), root, f"{root}/reports", runs, categories=categories
    )
    return changed_answers(reports).select(
        "restated_month", "period_start", "question", "category", "month", "area_id", "old_value", "new_value"
    )
