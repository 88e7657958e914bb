"""The six questions on a tiny hand-made supplier delivery with known answers.

The fixture has ties (eggs in Q1 to Q3, grains in Q5), a NULL weight
(S2 eggs in March), a missing area-month (S6 and M4 in March) and areas
missing from the lookup (S7, M5) whose figures never change.  Each mid
row is the sum of its small rows.  All names and codes are made up.
"""

import datetime as dt
import os

import pytest

from basketscope import model
from basketscope.plans import areas, curation, questions
from basketscope.sources.supplier_csv import read_supplier_lookup, read_supplier_period
from tests.frames import assert_same_rows

LOOKUP = """LSOA11CD,MSOA11CD,LSOA11NM,MSOA11NM,LAD15NM
S1,M1,Ealwick 001A,Ealwick 001,Ealwick
S2,M1,Ealwick 001B,Ealwick 001,Ealwick
S3,M2,Ealwick 002A,Ealwick 002,Ealwick
S4,M3,Richlow on Thane 001A,Richlow on Thane 001,Richlow on Thane
S5,M3,Richlow on Thane 001B,Richlow on Thane 001,Richlow on Thane
S6,M4,Camstead 001A,Camstead 001,Camstead
"""

SALES = """Jan,lsoa,S1,1,10,4,10
Jan,lsoa,S2,3,2,1,10
Jan,lsoa,S3,2,8,2,10
Jan,lsoa,S4,1,3,5,10
Jan,lsoa,S5,1,3,6,10
Jan,lsoa,S6,1,11,1,10
Jan,lsoa,S7,0.5,0.5,0.5,1
Jan,msoa,M1,4,12,5,20
Jan,msoa,M2,2,8,2,10
Jan,msoa,M3,2,6,11,20
Jan,msoa,M4,1,11,1,10
Jan,msoa,M5,0.5,0.5,0.5,1
Feb,lsoa,S1,2,5,1,10
Feb,lsoa,S2,2,2,1,10
Feb,lsoa,S3,4,9,2,10
Feb,lsoa,S4,0,3,7,10
Feb,lsoa,S5,1,3,2,10
Feb,lsoa,S6,0,20,1,10
Feb,lsoa,S7,0.5,0.5,0.5,2
Feb,msoa,M1,4,7,2,20
Feb,msoa,M2,4,9,2,10
Feb,msoa,M3,1,6,9,20
Feb,msoa,M4,0,20,1,10
Feb,msoa,M5,0.5,0.5,0.5,2
Mar,lsoa,S1,1,5,1,10
Mar,lsoa,S2,,2,1,10
Mar,lsoa,S3,2,9,2,10
Mar,lsoa,S4,1,3,3,10
Mar,lsoa,S5,2,3,6,10
Mar,lsoa,S7,0.5,0.5,0.5,3
Mar,msoa,M1,1,7,2,20
Mar,msoa,M2,2,9,2,10
Mar,msoa,M3,3,6,9,20
Mar,msoa,M5,0.5,0.5,0.5,3
"""

HEADER = "area_id,f_eggs_weight,f_fruit_veg_weight,f_grains_weight,num_transactions"
JAN, FEB, MAR = dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)
CATS = ["eggs", "fruit_veg", "grains"]


def write_fixture(folder: str) -> None:
    files: dict[str, list[str]] = {}
    for line in SALES.strip().splitlines():
        mon, level, rest = line.split(",", 2)
        files.setdefault(f"{mon}_{level}_grocery.csv", []).append(rest)
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(HEADER + "\n" + "\n".join(rows) + "\n")
    with open(os.path.join(folder, "lookupLsoaMsoa.csv"), "w") as f:
        f.write(LOOKUP)


@pytest.fixture(scope="module")
def fixture_data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("supplier"))
    write_fixture(folder)
    raw = read_supplier_period(spark, folder, 2022, 1)
    current = curation.current_rows(raw)
    long = curation.long_rows(current, CATS).cache()
    lookup = read_supplier_lookup(spark, os.path.join(folder, "lookupLsoaMsoa.csv")).cache()
    return long, lookup, current


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_q1_totals_count_mid_rows_only(fixture_data):
    long, _, _ = fixture_data
    got = rows(questions.category_trend(long), "category", "month", "total_weight")
    want = [
        ("eggs", JAN, 9.5), ("eggs", FEB, 9.5), ("eggs", MAR, 6.5),
        ("fruit_veg", JAN, 37.5), ("fruit_veg", FEB, 42.5), ("fruit_veg", MAR, 22.5),
        ("grains", JAN, 19.5), ("grains", FEB, 14.5), ("grains", MAR, 13.5),
    ]
    assert_same_rows(got, want)


def test_q1_trend_directions(fixture_data):
    long, _, _ = fixture_data
    got = rows(questions.category_trend(long), "category", "month", "delta", "direction")
    want = [
        ("eggs", JAN, None, None), ("eggs", FEB, 0.0, "flat"), ("eggs", MAR, -3.0, "decrease"),
        ("fruit_veg", JAN, None, None), ("fruit_veg", FEB, 5.0, "increase"), ("fruit_veg", MAR, -20.0, "decrease"),
        ("grains", JAN, None, None), ("grains", FEB, -5.0, "decrease"), ("grains", MAR, -1.0, "decrease"),
    ]
    assert_same_rows(got, want)


def test_q1_peak_keeps_ties_and_label(fixture_data):
    long, _, _ = fixture_data
    got = rows(questions.peak_month(long), "category", "month", "total_weight")
    assert_same_rows(got, [("eggs", JAN, 9.5), ("eggs", FEB, 9.5), ("fruit_veg", FEB, 42.5), ("grains", JAN, 19.5)])
    labels = dict(rows(questions.peak_month_label(long), "category", "peak_label"))
    assert labels == {"eggs": "Jan 9.5, Feb 9.5", "fruit_veg": "Feb 42.5", "grains": "Jan 19.5"}


def test_q2_best_mid_area_per_month(fixture_data):
    long, _, _ = fixture_data
    got = rows(questions.top_area_per_month(long), "category", "month", "area_id", "weight", "area_rank")
    want = [
        ("eggs", JAN, "M1", 4.0, 1), ("eggs", FEB, "M1", 4.0, 1), ("eggs", FEB, "M2", 4.0, 1), ("eggs", MAR, "M3", 3.0, 1),
        ("fruit_veg", JAN, "M1", 12.0, 1), ("fruit_veg", FEB, "M4", 20.0, 1), ("fruit_veg", MAR, "M2", 9.0, 1),
        ("grains", JAN, "M3", 11.0, 1), ("grains", FEB, "M3", 9.0, 1), ("grains", MAR, "M3", 9.0, 1),
    ]
    assert_same_rows(got, want)


def test_q3_best_child_of_each_winner(fixture_data):
    long, lookup, _ = fixture_data
    got = rows(questions.top_child_of_top_area(long, long, lookup), "category", "month", "mid_id", "small_id", "weight")
    want = [
        ("eggs", JAN, "M1", "S2", 3.0), ("eggs", FEB, "M1", "S1", 2.0), ("eggs", FEB, "M1", "S2", 2.0),
        ("eggs", FEB, "M2", "S3", 4.0), ("eggs", MAR, "M3", "S5", 2.0),
        ("fruit_veg", JAN, "M1", "S1", 10.0), ("fruit_veg", FEB, "M4", "S6", 20.0), ("fruit_veg", MAR, "M2", "S3", 9.0),
        ("grains", JAN, "M3", "S5", 6.0), ("grains", FEB, "M3", "S4", 7.0), ("grains", MAR, "M3", "S5", 6.0),
    ]
    assert_same_rows(got, want)
    for _, _, mid, small, _ in got:
        assert (small, mid) in {("S1", "M1"), ("S2", "M1"), ("S3", "M2"), ("S4", "M3"), ("S5", "M3"), ("S6", "M4")}


def test_q4_period_total_of_winners(fixture_data):
    long, _, _ = fixture_data
    got = rows(questions.top_area_total(long), "category", "mid_id", "total_weight")
    want = [
        ("eggs", "M1", 9.0), ("eggs", "M2", 8.0), ("eggs", "M3", 6.0),
        ("fruit_veg", "M1", 26.0), ("fruit_veg", "M2", 26.0), ("fruit_veg", "M4", 31.0),
        ("grains", "M3", 29.0),
    ]
    assert_same_rows(got, want)


def test_q5_sums_then_ranks(fixture_data):
    long, lookup, _ = fixture_data
    got = rows(questions.district_top_area(long, lookup, "Eal"), "category", "small_id", "total_weight", "area_rank")
    want = [("eggs", "S3", 8.0, 1), ("fruit_veg", "S3", 26.0, 1), ("grains", "S1", 6.0, 1), ("grains", "S3", 6.0, 1)]
    assert_same_rows(got, want)


def test_q6_counts_each_mid_area_once(fixture_data):
    long, lookup, _ = fixture_data
    got = rows(questions.district_total(long, lookup, "Richlow"), "category", "total_weight")
    assert_same_rows(got, [("eggs", 6.0), ("fruit_veg", 18.0), ("grains", 29.0)])


def test_unchanged_mid_areas(fixture_data):
    _, _, current = fixture_data
    from basketscope.functions.months import period

    got = rows(areas.unchanged_areas(current, period(2022, 1)), "area_id", "f_eggs_weight")
    assert got == [("M5", 0.5)]


def test_small_and_mid_totals_agree(fixture_data):
    long, _, _ = fixture_data
    small = questions.monthly_totals(long, model.SMALL)
    mid = questions.monthly_totals(long, model.MID)
    # The small rows lack S2's eggs in March (NULL) and S6 in March, as the
    # mid rows lack M4 in March; every other month and category agrees.
    assert_same_rows(
        rows(small.where("month < '2022-03-01'"), "category", "month", "total_weight"),
        rows(mid.where("month < '2022-03-01'"), "category", "month", "total_weight"),
    )
