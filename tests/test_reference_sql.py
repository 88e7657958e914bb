"""Every job against DuckDB SQL stating the same result, on small and on dirty tables."""

import pytest

from basketscope.plans import areas, completion, curation, districts, export, history, incremental, quality, questions, sql_questions
from basketscope.streaming import deliveries
from tests.frames import assert_same_rows, duck_connection, duck_rows

CASES = {
    "category_trend": (questions.category_trend_job, questions.CATEGORY_TREND_SQL),
    "peak_month": (questions.peak_month_job, questions.PEAK_MONTH_SQL),
    "peak_month_label": (questions.peak_month_label_job, questions.PEAK_MONTH_LABEL_SQL),
    "top_area_per_month": (questions.top_area_per_month_job, questions.TOP_AREA_PER_MONTH_SQL),
    "top_child_of_top_area": (questions.top_child_of_top_area_job, questions.TOP_CHILD_OF_TOP_AREA_SQL),
    "top_area_total": (questions.top_area_total_job, questions.TOP_AREA_TOTAL_SQL),
    "district_top_area": (questions.district_top_area_job, questions.DISTRICT_TOP_AREA_SQL),
    "district_total": (questions.district_total_job, questions.DISTRICT_TOTAL_SQL),
    "period_files": (questions.period_files_job, questions.PERIOD_FILES_SQL),
    "quarter_sales_report": (questions.quarter_sales_report_job, questions.QUARTER_SALES_REPORT_SQL),
    "curate_monthly_sales": (curation.curate_monthly_sales_job, curation.CURATE_MONTHLY_SALES_SQL),
    "sales_long": (curation.sales_long_job, curation.SALES_LONG_SQL),
    "union_area_levels": (curation.union_area_levels_job, curation.UNION_AREA_LEVELS_SQL),
    "load_area_lookup": (curation.load_area_lookup_job, curation.LOAD_AREA_LOOKUP_SQL),
    "quarantine_measure_text": (quality.quarantine_measure_text_job, quality.QUARANTINE_MEASURE_TEXT_SQL),
    "delivery_column_profile": (quality.delivery_column_profile_job, quality.DELIVERY_COLUMN_PROFILE_SQL),
    "delivery_completeness": (quality.delivery_completeness_job, quality.DELIVERY_COMPLETENESS_SQL),
    "hierarchy_conflicts": (quality.hierarchy_conflicts_job, quality.HIERARCHY_CONFLICTS_SQL),
    "unknown_areas": (quality.unknown_areas_job, quality.UNKNOWN_AREAS_SQL),
    "silent_areas": (quality.silent_areas_job, quality.SILENT_AREAS_SQL),
    "area_lifecycle": (quality.area_lifecycle_job, quality.AREA_LIFECYCLE_SQL),
    "missing_area_months": (quality.missing_area_months_job, quality.MISSING_AREA_MONTHS_SQL),
    "district_name_mismatches": (quality.district_name_mismatches_job, quality.DISTRICT_NAME_MISMATCHES_SQL),
    "restatement_changes": (quality.restatement_changes_job, quality.RESTATEMENT_CHANGES_SQL),
    "rolling_three_month_totals": (areas.rolling_three_month_totals_job, areas.ROLLING_THREE_MONTH_TOTALS_SQL),
    "area_month_over_month": (areas.area_month_over_month_job, areas.AREA_MONTH_OVER_MONTH_SQL),
    "area_trend_slope": (areas.area_trend_slope_job, areas.AREA_TREND_SLOPE_SQL),
    "weight_per_transaction": (areas.weight_per_transaction_job, areas.WEIGHT_PER_TRANSACTION_SQL),
    "category_mix_per_area": (areas.category_mix_per_area_job, areas.CATEGORY_MIX_PER_AREA_SQL),
    "area_outliers": (areas.area_outliers_job, areas.AREA_OUTLIERS_SQL),
    "area_best_month": (areas.area_best_month_job, areas.AREA_BEST_MONTH_SQL),
    "category_max": (areas.category_max_job, areas.CATEGORY_MAX_SQL),
    "rows_at_category_max": (areas.rows_at_category_max_job, areas.ROWS_AT_CATEGORY_MAX_SQL),
    "top_two_values": (areas.top_two_values_job, areas.TOP_TWO_VALUES_SQL),
    "value_frequency": (areas.value_frequency_job, areas.VALUE_FREQUENCY_SQL),
    "areas_by_weight": (areas.areas_by_weight_job, areas.AREAS_BY_WEIGHT_SQL),
    "top_k_areas_per_category": (areas.top_k_areas_per_category_job, areas.TOP_K_AREAS_PER_CATEGORY_SQL),
    "district_max": (areas.district_max_job, areas.DISTRICT_MAX_SQL),
    "unchanged_areas": (areas.unchanged_areas_job, areas.UNCHANGED_AREAS_SQL),
    "months_side_by_side": (areas.months_side_by_side_job, areas.MONTHS_SIDE_BY_SIDE_SQL),
    "children_of_area": (areas.children_of_area_job, areas.CHILDREN_OF_AREA_SQL),
    "level_reconciliation": (areas.level_reconciliation_job, areas.LEVEL_RECONCILIATION_SQL),
    "mid_area_children": (areas.mid_area_children_job, areas.MID_AREA_CHILDREN_SQL),
    "district_prefix_areas": (areas.district_prefix_areas_job, areas.DISTRICT_PREFIX_AREAS_SQL),
    "district_monthly_totals": (districts.district_monthly_totals_job, districts.DISTRICT_MONTHLY_TOTALS_SQL),
    "district_category_trend": (districts.district_category_trend_job, districts.DISTRICT_CATEGORY_TREND_SQL),
    "district_top_k_areas": (districts.district_top_k_areas_job, districts.DISTRICT_TOP_K_AREAS_SQL),
    "hierarchy_rollup": (districts.hierarchy_rollup_job, districts.HIERARCHY_ROLLUP_SQL),
    "category_share_by_district": (districts.category_share_by_district_job, districts.CATEGORY_SHARE_BY_DISTRICT_SQL),
    "region_category_totals": (districts.region_category_totals_job, districts.REGION_CATEGORY_TOTALS_SQL),
    "district_per_capita": (districts.district_per_capita_job, districts.DISTRICT_PER_CAPITA_SQL),
    "district_rank_by_category": (districts.district_rank_by_category_job, districts.DISTRICT_RANK_BY_CATEGORY_SQL),
    "district_category_peak_month": (districts.district_category_peak_month_job, districts.DISTRICT_CATEGORY_PEAK_MONTH_SQL),
    "category_seasonality": (districts.category_seasonality_job, districts.CATEGORY_SEASONALITY_SQL),
    "year_over_year_category": (districts.year_over_year_category_job, districts.YEAR_OVER_YEAR_CATEGORY_SQL),
    "district_basket_size": (districts.district_basket_size_job, districts.DISTRICT_BASKET_SIZE_SQL),
    "representativeness_scaled_totals": (
        districts.representativeness_scaled_totals_job, districts.REPRESENTATIVENESS_SCALED_TOTALS_SQL
    ),
    "mid_area_shares": (sql_questions.ask, sql_questions.MID_AREA_SHARES_SQL),
    "area_density_sales": (areas.area_density_sales_job, areas.AREA_DENSITY_SALES_SQL),
    "sales_version_history": (history.sales_version_history_job, history.SALES_VERSION_HISTORY_SQL),
    "fill_missing_area_figures": (completion.fill_missing_area_figures_job, completion.FILL_MISSING_AREA_FIGURES_SQL),
    "monthly_file_export": (export.monthly_file_export_job, export.MONTHLY_FILE_EXPORT_SQL),
    "merge_restated_deliveries": (incremental.merge_restated_deliveries, curation.CURATE_MONTHLY_SALES_SQL),
    "refresh_restated_aggregates": (incremental.refresh_restated_aggregates, districts.DISTRICT_MONTHLY_TOTALS_SQL),
}

SLOW = {"merge_restated_deliveries", "refresh_restated_aggregates"}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    if name in SLOW and tables != "odd":
        pytest.skip("runs once, on the dirty tables")
    directory = f"{data_root}/{tables}"
    job, sql = CASES[name]
    df = job(spark, directory)
    names, expected = duck_rows(duck_connection(directory), sql)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected, label=f"{name} on {tables}")


def test_stream_totals_sql_states_category_totals(spark, data_root):
    directory = f"{data_root}/sf0.001"
    names, expected = duck_rows(duck_connection(directory), deliveries.STREAM_RUNNING_CATEGORY_TOTALS_SQL)
    got = deliveries.category_totals(curation.read_current(spark, directory))
    assert got.columns == names
    assert_same_rows([tuple(r) for r in got.collect()], expected)
