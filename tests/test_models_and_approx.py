"""Checks without reference SQL: brute force, held-out accuracy and exact recomputation."""

import datetime as dt
import functools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketscope import model
from basketscope.operators.ranking import number_rows
from basketscope.plans import areas, completion, curation, districts, models
from tests.deliveries_fixture import write_tables
from tests.frames import duck_connection


def test_number_rows_matches_sorting_on_the_driver(spark):
    rng = np.random.default_rng(3)
    rows = [(f"A{i:05d}", float(rng.integers(0, 20))) for i in range(3000)]
    df = spark.createDataFrame(rows, "area_id string, weight double").repartition(7)
    got = {r["area_id"]: r["position"] for r in number_rows(df, [F.desc("weight"), F.asc("area_id")], partitions=5).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {a: i + 1 for i, (a, _) in enumerate(want)}


def test_approx_quantiles_within_the_stated_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = areas.approx_area_weight_quantiles_job(spark, d).toPandas()
    long = curation.read_long(spark, d).toPandas()
    groups = {k: np.sort(g["weight"].to_numpy()) for k, g in long.groupby(["area_level", "category", "month"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        w = groups[(r.area_level, r.category, r.month)]
        n = len(w)
        for p, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            target = math.ceil(p * n)
            exact = w[target - 1]
            below, at_or_below = int((w < v).sum()), int((w <= v).sum())
            ok_rank = below <= target - 1 + 0.01 * n and at_or_below >= target - 0.01 * n
            assert ok_rank or abs(v - exact) <= 0.01 * abs(exact), (r, p, v, exact)


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = {(r[0], r[1]): r[2] for r in districts.approx_distinct_active_areas_job(spark, d).collect()}
    current = curation.read_level_current(spark, d, model.SMALL)
    exact = {(r[0], r[1]): r[2] for r in current.groupBy("lad15cd", "month").agg(F.count_distinct("area_id")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_held_out_accuracy(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    pred = models.next_month_forecast_job(spark, d).toPandas()
    con = duck_connection(d)
    actual = con.execute(
        f"WITH {curation.CURRENT_ROWS_CTES} SELECT lad15cd AS district_code, category, month, sum(weight) AS actual "
        "FROM long_rows WHERE area_level = 'small' AND month >= DATE '2023-10-01' GROUP BY 1, 2, 3"
    ).df()
    actual["month"] = pd.to_datetime(actual["month"]).dt.date
    j = actual.merge(pred, on=["district_code", "category", "month"], how="left")
    assert len(j) == len(pred) and j["predicted_weight"].notna().all()
    assert (j["predicted_weight"] - j["actual"]).abs().sum() <= 0.10 * j["actual"].sum()


def test_forecast_uses_no_month_after_the_cut_off(spark, data_root):
    current = curation.read_level_current(spark, f"{data_root}/sf0.01", model.SMALL)
    dlong = districts.district_long(current)
    base = models.next_month_forecast(dlong)
    inflated = dlong.withColumn(
        "weight", F.when(F.col("month") > F.lit(dt.date(2023, 9, 1)), F.col("weight") * 10).otherwise(F.col("weight"))
    )
    a = {tuple(r[:3]): r[3] for r in base.collect()}
    b = {tuple(r[:3]): r[3] for r in models.next_month_forecast(inflated).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)


def test_segments_assign_every_area_to_its_nearest_centre(spark, data_root):
    seg = models.area_segments_job(spark, f"{data_root}/sf0.01").toPandas()
    profiles = models.basket_profiles(curation.read_long(spark, f"{data_root}/sf0.01", level=model.SMALL)).toPandas()
    assert sorted(seg["area_id"]) == sorted(profiles["area_id"])
    x = seg[model.CATEGORIES].to_numpy()
    centres = np.stack([x[seg["segment"] == k].mean(axis=0) for k in sorted(seg["segment"].unique())])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = np.array(sorted(seg["segment"].unique()))[d.argmin(axis=1)]
    assert (nearest == seg["segment"].to_numpy()).mean() > 0.97
    assert np.allclose(x.sum(axis=1), 1.0)


def test_segments_separate_obvious_baskets(spark):
    # Made-up areas: half buy mostly eggs, half mostly wine.
    rows = []
    for i in range(40):
        main = "eggs" if i % 2 == 0 else "wine"
        for c in model.CATEGORIES:
            rows.append(("small", f"A{i}", dt.date(2022, 1, 1), c, 100.0 if c == main else 1.0 + (i % 3)))
    long = spark.createDataFrame(rows, "area_level string, area_id string, month date, category string, weight double")
    seg = models.area_segments(long, k=2).toPandas()
    groups = seg.groupby(seg["area_id"].str[1:].astype(int) % 2)["segment"].nunique()
    assert list(groups) == [1, 1]
    assert seg.groupby("segment").size().tolist() == [20, 20]


@pytest.mark.parametrize("job", [functools.partial(models.area_segments_job, k=2), models.next_month_forecast_job, completion.fill_missing_area_figures_job])
def test_sales_are_read_once(spark, tmp_path, job):
    folder = write_tables(spark, str(tmp_path / "tables"))
    assert not [f for f in job(spark, folder).inputFiles() if "grocery" in f]
