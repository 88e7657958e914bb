"""Versions at several times, and small areas completed by hand, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from basketscope import model
from basketscope.plans import completion, curation, history
from basketscope.sources import tables
from tests.frames import assert_same_rows
from tests.rows import raw_frame, raw_row

JAN, FEB = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
T = [dt.datetime(2022, 3, day) for day in range(1, 6)]


def test_versions_follow_one_another(spark):
    rows = [
        raw_row("LS1", JAN, 1, T[0], eggs="1"), raw_row("LS1", JAN, 1, T[0], eggs="1"), raw_row("ls1 ", JAN, 2, T[1], eggs="1"),
        raw_row("LS1", JAN, 4, T[3], eggs="3"), raw_row("LS1", JAN, 3, T[3], eggs="2"), raw_row("LS1", FEB, 1, T[0], eggs="9"),
    ]
    found = history.sales_version_history(raw_frame(spark, rows), raw_frame(spark, []))
    short = found.select("area_id", "month", "valid_from", "valid_to", "delivery_id", "f_eggs_weight")
    assert sorted(map(tuple, short.collect()), key=str) == sorted([
        ("LS1", JAN, T[0], T[1], 1, 1.0), ("LS1", JAN, T[1], T[3], 2, 1.0), ("LS1", JAN, T[3], None, 4, 3.0),
        ("LS1", FEB, T[0], None, 1, 9.0),
    ], key=str)


def test_any_earlier_table_can_be_read_again(spark, data_root):
    small, mid = (read(spark, f"{data_root}/odd") for read in (tables.read_small, tables.read_mid))
    found = history.sales_version_history(small, mid).cache()
    times = small.select(F.unix_micros("loaded_at").alias("t")).agg(F.percentile("t", [0.0, 0.4, 0.9, 1.0])).first()[0]
    columns = ["area_level", "area_id", "month", "delivery_id", "lad15cd", *model.MEASURE_COLUMNS]
    for t in times:
        time = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(t))
        until = [df.where(F.unix_micros("loaded_at") <= int(t)) for df in (small, mid)]
        want = curation.curate_monthly_sales(*until).select(*columns).collect()
        assert want
        assert_same_rows(history.as_of(found, time).select(*columns).collect(), want)


def test_figures_are_recovered_from_the_mid_area(spark):
    rows = [("small", "S1", JAN, 1.0, 2.0), ("small", "S2", JAN, None, 3.0), ("small", "S4", JAN, 7.0, None),
            ("mid", "M1", JAN, 5.25, 4.0), ("mid", "M2", JAN, 6.0, 6.0), ("small", "gone", JAN, 1.0, 1.0), ("mid", "M1", FEB, 8.0, None)]
    others = [f"cast(null as double) as {c}" for c in model.MEASURE_COLUMNS[2:]]
    eggs, fruit = model.MEASURE_COLUMNS[:2]
    current = spark.createDataFrame(rows, f"area_level string, area_id string, month date, {eggs} double, {fruit} double")
    areas = spark.createDataFrame([("S1", "M1"), ("S2", "M1"), ("S3", "M1"), ("S4", "M2"), ("S5", "M2")], "small_id string, mid_id string")
    found = completion.fill_missing_area_figures(current.selectExpr("*", *others), areas)
    got = {(r.area_id, r.month, r.category): (r.weight, r.source) for r in found.collect()}
    assert len(got) == 5 * 2 * 12
    missing = (None, "missing")
    # Eggs: two of M1's areas are unknown.  Fruit: S3 alone is, and the others already sold more than M1.
    assert [got[f"S{i}", JAN, "eggs"] for i in range(1, 6)] == [(1.0, "reported"), missing, missing, (7.0, "reported"), (0.0, "derived")]
    assert [got[f"S{i}", JAN, "fruit_veg"] for i in range(1, 6)] == [(2.0, "reported"), (3.0, "reported"), (0.0, "derived"), missing, missing]
    assert {got[f"S{i}", FEB, "eggs"] for i in range(1, 6)} == {missing}
    alone = completion.fill_missing_area_figures(current.selectExpr("*", *others), areas.where("small_id = 'S2'"))
    assert [r.weight for r in alone.where("category = 'eggs' and source = 'derived'").orderBy("month").collect()] == [5.25, 8.0]
