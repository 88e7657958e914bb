"""Physical plans: no Python in the hot path, no cross products, filters and limits pushed down."""

import contextlib
import io

import pytest

from basketscope.plans import areas, curation, districts, quality, questions


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = {
    "category_trend": questions.category_trend_job,
    "top_area_per_month": questions.top_area_per_month_job,
    "top_child_of_top_area": questions.top_child_of_top_area_job,
    "top_area_total": questions.top_area_total_job,
    "district_top_area": questions.district_top_area_job,
    "district_total": questions.district_total_job,
    "curate": lambda s, d: curation.read_current(s, d),
    "delivery_completeness": lambda s, d: quality.delivery_completeness(
        *[f(s, d) for f in (curation.tables.read_deliveries, curation.tables.read_small, curation.tables.read_mid, curation.tables.read_area_lookup)]
    ),
    "rolling_three_month_totals": areas.rolling_three_month_totals_job,
    "area_outliers": areas.area_outliers_job,
    "rows_at_category_max": areas.rows_at_category_max_job,
    "district_per_capita": districts.district_per_capita_job,
    "hierarchy_rollup": districts.hierarchy_rollup_job,
    "district_top_k_areas": districts.district_top_k_areas_job,
}

PERIOD_JOBS = ["category_trend", "top_area_per_month", "top_child_of_top_area", "district_top_area", "district_total",
               "district_per_capita", "district_top_k_areas"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation_or_cross_product(spark, data_root, name):
    text = plan_text(JOBS[name](spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name", PERIOD_JOBS)
def test_period_reaches_the_scan(spark, data_root, name):
    text = plan_text(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(month,2022-01-01)" in text and "LessThan(month,2022-04-01)" in text


@pytest.mark.parametrize(
    "job", [questions.top_child_of_top_area_job, areas.children_of_area_job, areas.level_reconciliation_job]
)
def test_each_sales_table_is_scanned_once(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for table in ("grocery_small", "grocery_mid"):
        assert sum(line.startswith("Location") and table in line for line in text.splitlines()) == 1


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(questions.category_trend_job(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("f_wine_weight" not in s and "num_customers" not in s for s in schemas)


@pytest.mark.parametrize("name", ["top_area_per_month", "district_top_area", "district_top_k_areas"])
def test_top_k_limits_rows_before_the_shuffle(spark, data_root, name):
    text = plan_text(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text
