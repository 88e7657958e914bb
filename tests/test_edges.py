"""Edge cases: periods, measure text, schemas, missing files, gaps, empty input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.measures import normalise_area_code, parse_measure
from basketscope.functions.months import month_name, period, plain_number, validate_start_month
from basketscope.plans import curation, questions
from basketscope.sources import tables
from basketscope.sources.supplier_csv import read_supplier_period
from tests.rows import raw_frame, raw_row

JAN, FEB, MAR = dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)


@pytest.mark.parametrize("bad", [0, 13, -1, 1.5, "1", True])
def test_start_month_outside_1_to_12_is_rejected(bad):
    with pytest.raises(ValueError):
        validate_start_month(bad)


def test_jobs_reject_bad_start_month(spark, data_root):
    with pytest.raises(ValueError):
        questions.category_trend_job(spark, f"{data_root}/sf0.001", start_month=13)
    with pytest.raises(ValueError):
        questions.period_files_job(spark, f"{data_root}/sf0.001", start_month=0)


def test_period_runs_into_next_year_in_calendar_order():
    assert period(2022, 1).months == [JAN, FEB, MAR]
    assert period(2022, 11).months == [dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1)]
    assert period(2022, 12).months == [dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1)]


def test_period_files_across_year_end(spark, data_root):
    got = questions.period_files_job(spark, f"{data_root}/sf0.01", 2022, 12).collect()
    by_index = {(r["period_index"], r["month"]) for r in got}
    assert {(1, dt.date(2022, 12, 1)), (2, dt.date(2023, 1, 1)), (3, dt.date(2023, 2, 1))} <= by_index
    assert {r["period_index"] for r in got} == {1, 2, 3}


def test_measure_text_parsing(spark):
    cases = [
        (" 12.5 ", 12.5), ("1.250000E+01", 12.5), ("1.234500E+02", 123.45), ("0", 0.0), ("-0", 0.0),
        ("+.5", 0.5), ("7.", 7.0), ("n/a", None), ("NaN", None), ("", None), ("   ", None), (None, None),
        ("inf", None), ("Infinity", None), ("1e999", None), ("12,5", None), ("1d", None), ("0x10", None),
        ("\t3\n", 3.0),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    assert got == [v for _, v in cases]


def test_area_codes_are_trimmed_and_upper_cased(spark):
    df = spark.createDataFrame([("ls00000001 ",), (" LS00000001",), ("LS00000001\t",)], "a string")
    assert {r[0] for r in df.select(normalise_area_code("a")).collect()} == {"LS00000001"}


def test_month_names_and_plain_numbers(spark):
    df = spark.createDataFrame([(dt.date(2022, m, 1), v) for m, v in [(1, 9.5), (2, 3018.0), (12, 0.125), (3, 100.0)]], "m date, v double")
    got = [(r[0], r[1]) for r in df.select(month_name("m"), plain_number("v")).collect()]
    assert got == [("Jan", "9.5"), ("Feb", "3018"), ("Dec", "0.13"), ("Mar", "100")]


def test_copies_restatements_and_code_spelling_collapse(spark):
    later = dt.datetime(2022, 6, 1)
    raw = raw_frame(spark, [
        raw_row("LS1", JAN, 1, eggs="1"),
        raw_row("LS1", JAN, 1, eggs="1"),
        raw_row("ls1 ", JAN, 1, eggs="1"),
        raw_row("LS1", JAN, 7, loaded_at=later, eggs="n/a"),
        raw_row("LS2", JAN, 1, eggs="2"),
    ])
    current = curation.current_rows(curation.tag_level(raw, model.SMALL))
    got = {(r["area_id"], r["delivery_id"], r["f_eggs_weight"]) for r in current.collect()}
    # The restated row wins even though its new value is unreadable.
    assert got == {("LS1", 7, None), ("LS2", 1, 2.0)}


def test_declared_schema_mismatch_fails(spark, scratch):
    path = os.path.join(scratch, "grocery_small.parquet")
    raw = raw_frame(spark, [raw_row("LS1", JAN, eggs="1")])
    raw.drop("f_wine_weight").withColumn("extra", F.lit(1)).write.parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="missing.*f_wine_weight.*unexpected.*extra"):
        tables.read_raw_sales(spark, path)


def _write_csv(folder, name, header, rows):
    with open(os.path.join(folder, name), "w") as f:
        f.write(header + "\n" + "\n".join(rows) + "\n")


def test_csv_levels_with_different_column_order_bind_by_name(spark, scratch):
    for mon in ["Jan", "Feb", "Mar"]:
        _write_csv(scratch, f"{mon}_lsoa_grocery.csv", "area_id,f_eggs_weight,num_transactions", ["S1,1,10"])
        _write_csv(scratch, f"{mon}_msoa_grocery.csv", "num_transactions,f_eggs_weight,area_id", ["20,4,M1"])
    raw = read_supplier_period(spark, scratch, 2022, 1)
    got = {(r["area_level"], r["area_id"], r["f_eggs_weight"], r["num_transactions"]) for r in raw.collect()}
    assert got == {("small", "S1", "1", 10), ("mid", "M1", "4", 20)}


def test_csv_files_of_one_level_with_different_order_fail(spark, scratch):
    _write_csv(scratch, "Jan_lsoa_grocery.csv", "area_id,f_eggs_weight,f_grains_weight", ["S1,1,2"])
    _write_csv(scratch, "Feb_lsoa_grocery.csv", "area_id,f_grains_weight,f_eggs_weight", ["S1,2,1"])
    _write_csv(scratch, "Mar_lsoa_grocery.csv", "area_id,f_eggs_weight,f_grains_weight", ["S1,1,2"])
    raw = read_supplier_period(spark, scratch, 2022, 1, levels=[model.SMALL])
    with pytest.raises(Exception, match="(?i)header|schema"):
        raw.collect()


def test_missing_month_file_is_path_not_found(spark, scratch):
    _write_csv(scratch, "Jan_lsoa_grocery.csv", "area_id,f_eggs_weight", ["S1,1"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_supplier_period(spark, scratch, 2022, 1, levels=[model.SMALL]).collect()


def _long(spark, rows):
    raw = raw_frame(spark, rows)
    return curation.long_rows(curation.current_rows(curation.tag_level(raw, model.MID)), model.DEFAULT_CATEGORIES)


def test_gap_in_middle_month_leaves_third_month_without_delta(spark):
    long = _long(spark, [raw_row("M1", JAN, eggs="4", grains="1"), raw_row("M1", FEB, grains="2"), raw_row("M1", MAR, eggs="5", grains="3")])
    got = {(r["category"], r["month"]): (r["delta"], r["direction"]) for r in questions.category_trend(long).collect()}
    assert got[("eggs", MAR)] == (None, None)
    assert got[("grains", MAR)] == (1.0, "increase")
    assert ("eggs", FEB) not in got


def test_prefix_matching_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert questions.district_top_area_job(spark, d, prefix="Zzz").count() == 0
    got = {r["category"]: r["total_weight"] for r in questions.district_total_job(spark, d, prefix="Zzz").collect()}
    assert got == {"eggs": 0.0, "fruit_veg": 0.0, "grains": 0.0}


def test_prefix_is_case_sensitive_and_pools_districts(spark, data_root):
    d = f"{data_root}/sf0.01"
    lookup = tables.read_area_lookup(spark, d)
    from basketscope.operators.hierarchy import district_small_areas

    assert district_small_areas(lookup, "ash").count() == 0
    names = {r[0] for r in lookup.where(F.trim("lad15nm").startswith("Ash")).select(F.trim("lad15nm")).distinct().collect()}
    assert len(names) >= 2
    assert district_small_areas(lookup, "Ash").count() == lookup.where(F.trim("lad15nm").startswith("Ash")).select("lsoa11cd").distinct().count()


def test_empty_sales_give_empty_results_with_columns(spark, data_root):
    long = _long(spark, [])
    lookup = tables.read_area_lookup(spark, f"{data_root}/sf0.001")
    assert questions.category_trend(long).columns == ["category", "month", "total_weight", "delta", "direction"]
    assert questions.category_trend(long).count() == 0
    assert questions.top_area_per_month(long).count() == 0
    assert questions.top_child_of_top_area(long, long, lookup).count() == 0
    assert questions.peak_month_label(long).count() == 0
    assert {r["total_weight"] for r in questions.district_total(long, lookup, "Ash").collect()} == {0.0}


def test_ties_are_all_kept_and_nulls_never_rank(spark):
    long = _long(spark, [raw_row("M1", JAN, eggs="4"), raw_row("M2", JAN, eggs="4"), raw_row("M3", JAN, eggs="1"), raw_row("M4", JAN, eggs=None)])
    top = questions.top_area_per_month(long, k=1).collect()
    assert {r["area_id"] for r in top} == {"M1", "M2"}
    top2 = questions.top_area_per_month(long, k=2).collect()
    assert {(r["area_id"], r["area_rank"]) for r in top2} == {("M1", 1), ("M2", 1)}
    top3 = questions.top_area_per_month(long, k=3).collect()
    assert {(r["area_id"], r["area_rank"]) for r in top3} == {("M1", 1), ("M2", 1), ("M3", 3)}


def test_views_answer_sql_like_the_jobs(spark, data_root):
    from basketscope.sources.views import register_views

    d = f"{data_root}/sf0.001"
    names = register_views(spark, d, period(2022, 1), prefix="t_")
    assert names == ["t_current_sales", "t_sales", "t_areas"]
    sql = spark.sql(
        "SELECT category, month, sum(weight) AS total_weight FROM t_sales "
        "WHERE area_level = 'mid' AND category IN ('eggs', 'fruit_veg', 'grains') GROUP BY category, month"
    )
    job = questions.category_trend_job(spark, d).select("category", "month", "total_weight")
    assert sorted(tuple(r) for r in sql.collect()) == sorted(tuple(r) for r in job.collect())


def test_basket_size_uses_rows_with_known_weight_and_purchases(spark):
    from basketscope.plans.districts import district_basket_size

    raw = raw_frame(spark, [
        raw_row("LS1", JAN, lad15cd="DZ1", num_transactions=10, eggs="5", wine="15"),
        raw_row("LS2", JAN, lad15cd="DZ1", num_transactions=None, eggs="100"),
        raw_row("LS3", JAN, lad15cd="DZ1", num_transactions=30),
        raw_row("LS4", JAN, lad15cd="DZ2", num_transactions=0, eggs="1"),
    ])
    current = curation.current_rows(curation.tag_level(raw, model.SMALL))
    got = {r["district_code"]: tuple(r)[2:] for r in district_basket_size(current).collect()}
    assert got == {"DZ1": (20.0, 10, 2.0, 1), "DZ2": (1.0, 0, None, 1)}


def test_lookup_with_two_parents_for_a_small_area_is_refused(spark):
    # Made-up lookup rows: S1 is listed under two mid areas.
    rows = [("S1", "M1", "A 1", "A", "D1", "Ashby"), ("S1", "M2", "A 1", "B", "D1", "Ashby"),
            ("S2", "M2", "B 1", "B", "D1", "Ashby")]
    lookup = spark.createDataFrame(rows, model.AREA_LOOKUP_SCHEMA)
    with pytest.raises(ValueError, match="S1"):
        curation.load_area_lookup(lookup)
    from basketscope.plans.quality import hierarchy_conflicts

    assert [tuple(r) for r in hierarchy_conflicts(lookup).collect()] == [("small", "S1", "mid", 2)]


def test_density_is_null_for_unknown_or_zero_area(spark):
    from basketscope.plans.areas import area_density_sales

    rows = [raw_row("LS1", JAN, eggs="10"), raw_row("LS1", FEB, eggs="20"), raw_row("LS2", JAN, eggs="5")]
    raw = raw_frame(spark, rows).withColumn(
        "area_sq_km", F.when(F.col("area_id") == "LS1", F.lit(2.0)).otherwise(F.lit(0.0))
    )
    current = curation.current_rows(curation.tag_level(raw, model.SMALL))
    got = {r["area_id"]: (r["total_weight"], r["weight_per_sq_km"]) for r in area_density_sales(current, period(2022, 1)).collect()}
    assert got == {"LS1": (30.0, 15.0), "LS2": (5.0, None)}


def test_a_column_missing_from_one_file_stops_curation(spark, tmp_path):
    whole = raw_frame(spark, [raw_row("LS1", JAN, eggs="1")]).coalesce(1)
    for name in ("grocery_small", "grocery_mid"):
        whole.write.parquet(f"{tmp_path}/{name}.parquet")
        whole.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    assert curation.curate_monthly_sales_job(spark, str(tmp_path)).count() == 2
    whole.drop("f_fish_weight").write.mode("append").parquet(f"{tmp_path}/grocery_mid.parquet")
    with pytest.raises(tables.SchemaMismatch, match="f_fish_weight"):
        curation.curate_monthly_sales_job(spark, str(tmp_path))


def test_plain_numbers_skip_the_trim_and_read_the_same(spark):
    from pyspark.sql import functions as F

    from basketscope.functions import measures

    # Made-up cells: plain numbers, numbers in other forms, and text that a cast alone might take for a number.
    cells = {"12": 12.0, "12.": 12.0, "0.25": 0.25, "123456789012345.5": 123456789012345.5, "1234567890123456": 1234567890123456.0,
             " 3 ": 3.0, "-1": -1.0, ".5": 0.5, "1e3": 1000.0, "1e999": None, "12d": None, "1f": None, "5 ": None, "٣": None, "": None, None: None}
    found = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", measures.parse_measure("cell").alias("value"))
    assert {r.cell: r.value for r in found.collect()} == cells
    plain = spark.range(1).select(F.lit("12.5").rlike(measures.PLAIN_NUMBER), F.lit(" 12.5").rlike(measures.PLAIN_NUMBER))
    assert tuple(plain.first()) == (True, False)
