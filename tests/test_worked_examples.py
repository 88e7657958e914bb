"""Small made-up tables with their answers worked out by hand."""

import datetime as dt

import pytest

from basketscope import model
from basketscope.plans import areas, districts, sql_questions

JAN, JAN_BEFORE = dt.date(2022, 1, 1), dt.date(2021, 1, 1)
LONG = "area_level string, area_id string, month date, category string, weight double"
LOOKUP = "lsoa11cd string, msoa11cd string"


def test_weights_are_scaled_by_usable_shares_only(spark):
    shares = [(2.0, 0.5), (3.0, 1.0), (5.0, 0.0), (7.0, 1.5), (11.0, None), (13.0, float("nan")), (None, 0.5)]
    rows = [("small", "D1", JAN, share, eggs) for eggs, share in shares]
    rows += [("mid", "D1", JAN, 0.5, 100.0), ("small", "D2", JAN, None, 4.0), ("small", "D3", JAN, 0.5, None)]
    current = spark.createDataFrame(
        rows, "area_level string, lad15cd string, month date, representativeness double, f_eggs_weight double"
    ).selectExpr("*", *[f"cast(null as double) as {c}" for c in model.MEASURE_COLUMNS if c != "f_eggs_weight"])
    got = sorted(tuple(r) for r in districts.representativeness_scaled_totals(current).collect())
    assert got == [("D1", JAN, "eggs", 41.0, 7.0, 36.0), ("D2", JAN, "eggs", 4.0, None, 4.0)]


def test_a_month_is_compared_with_the_same_month_a_year_before(spark):
    rows = [("eggs", JAN_BEFORE, 4.0), ("eggs", JAN, 2.0), ("eggs", JAN, 3.0), ("eggs", dt.date(2022, 2, 1), 9.0),
            ("fish", JAN_BEFORE, 0.0), ("fish", JAN, 1.0)]
    got = districts.year_over_year_category(spark.createDataFrame(rows, "category string, month date, weight double"))
    assert sorted(tuple(r) for r in got.collect()) == [("eggs", JAN, 5.0, 4.0, 25.0), ("fish", JAN, 1.0, 0.0, None)]


def test_mid_areas_are_set_against_their_small_areas(spark):
    small = spark.createDataFrame(
        [("small", "S1", JAN, "eggs", 1.0), ("small", "S2", JAN, "eggs", 2.5), ("small", "S3", JAN, "eggs", 4.0),
         ("small", "unlisted", JAN, "eggs", 8.0)], LONG)
    mid = spark.createDataFrame([("mid", "M1", JAN, "eggs", 3.0), ("mid", "M3", JAN, "eggs", 6.0)], LONG)
    lookup = spark.createDataFrame([("S1", "M1"), ("S2", "M1"), ("S3", "M2"), ("S4", "M3")], LOOKUP)
    got = areas.level_reconciliation(small, mid, lookup)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("M1", JAN, "eggs", 3.5, 3.0, -0.5), ("M2", JAN, "eggs", 4.0, None, None), ("M3", JAN, "eggs", None, 6.0, None),
    ]


def test_any_sql_text_is_answered(spark, data_root):
    got = sql_questions.ask(spark, f"{data_root}/odd", "SELECT count(DISTINCT mid_id) AS n FROM areas WHERE mid_id <> ''")
    assert got.columns == ["n"] and got.first()["n"] > 0


@pytest.mark.parametrize("bad", [{"categories": ["eggs'"]}, {"categories": []}, {"start_month": 13}])
def test_a_share_question_needs_known_categories_and_a_month(bad):
    with pytest.raises(ValueError):
        sql_questions.mid_area_shares(**bad)
