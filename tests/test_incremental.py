"""The stored current table and refreshed district totals, delivery by delivery."""

import os

import pytest

from basketscope import model
from basketscope.plans import curation, districts, incremental
from basketscope.sources import tables
from tests.deliveries_fixture import write_tables
from tests.frames import assert_same_rows


@pytest.fixture()
def folder(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"))


def files_under(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def current_of(spark, folder):
    return [tuple(r) for r in curation.read_current(spark, folder).collect()]


def test_merge_equals_curated_table(spark, folder, tmp_path):
    got = incremental.merge_restated_deliveries(spark, folder, str(tmp_path / "store"))
    assert_same_rows([tuple(r) for r in got.collect()], current_of(spark, folder))
    eggs = {(r["area_id"], r["month"].month): r["f_eggs_weight"] for r in got.collect()}
    assert eggs[("LS1", 1)] == 1.5 and eggs[("LS3", 1)] is None


def test_rows_logged_under_another_level_or_month_are_kept(spark, folder, tmp_path):
    from tests.deliveries_fixture import DELIVERIES, FEB

    # The log names delivery 102 (mid areas of January) as one of small areas, and 101 with another month.
    log = [(d[0], d[1], "lsoa" if d[0] == 102 else d[2], FEB if d[0] == 101 else d[3], *d[4:]) for d in DELIVERIES]
    spark.createDataFrame(log, model.DELIVERIES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/other/deliveries.parquet")
    for name in ("grocery_small", "grocery_mid"):
        os.symlink(f"{folder}/{name}.parquet", f"{tmp_path}/other/{name}.parquet")
    got = incremental.merge_restated_deliveries(spark, f"{tmp_path}/other", str(tmp_path / "store"))
    assert_same_rows([tuple(r) for r in got.collect()], current_of(spark, folder))
    stored = incremental.CurrentTableStore(spark, str(tmp_path / "store")).stored_rows()
    assert stored.count() == stored.distinct().count()


def test_reapplying_changes_nothing(spark, folder, tmp_path):
    store_path = str(tmp_path / "store")
    incremental.merge_restated_deliveries(spark, folder, store_path)
    store = incremental.CurrentTableStore(spark, store_path)
    stored_before = store.stored_rows().count()
    files_before = files_under(store.rows_path)
    raw = curation.union_area_levels(tables.read_small(spark, folder), tables.read_mid(spark, folder))
    store.upsert(raw)
    store.upsert(raw)
    assert store.stored_rows().count() == stored_before
    assert all(os.path.exists(f) for f in files_before)
    assert_same_rows([tuple(r) for r in store.read().collect()], current_of(spark, folder))


def test_resume_after_stop_neither_loses_nor_doubles(spark, folder, tmp_path):
    store_path = str(tmp_path / "store")
    partial = incremental.merge_restated_deliveries(spark, folder, store_path, stop_after=1)
    eggs = {(r["area_id"], r["month"].month): r["f_eggs_weight"] for r in partial.collect()}
    assert eggs[("LS1", 1)] == 1.0, "the restatement arrives in a later wave"
    resumed = incremental.merge_restated_deliveries(spark, folder, store_path)
    assert_same_rows([tuple(r) for r in resumed.collect()], current_of(spark, folder))
    again = incremental.merge_restated_deliveries(spark, folder, store_path)
    assert_same_rows([tuple(r) for r in again.collect()], current_of(spark, folder))


def test_waves_keep_each_partition_in_arrival_order():
    log = [
        {"delivery_id": 1, "area_level": "lsoa", "month": "a"},
        {"delivery_id": 2, "area_level": "msoa", "month": "a"},
        {"delivery_id": 3, "area_level": "lsoa", "month": "a"},
        {"delivery_id": 4, "area_level": "lsoa", "month": "b"},
    ]
    waves = incremental.delivery_waves(log)
    assert [[d["delivery_id"] for d in w] for w in waves] == [[1, 2], [3, 4]]
    assert [[d["delivery_id"] for d in w] for w in incremental.delivery_waves(log, {1, 2})] == [[3, 4]]


def test_refreshed_totals_equal_full_recompute(spark, folder, tmp_path):
    store_path = str(tmp_path / "totals")
    want = [tuple(r) for r in districts.district_monthly_totals_job(spark, folder).collect()]
    first = incremental.refresh_restated_aggregates(spark, folder, store_path, stop_after=1)
    assert first.count() > 0
    got = incremental.refresh_restated_aggregates(spark, folder, store_path)
    assert_same_rows([tuple(r) for r in got.collect()], want)
    rerun = incremental.refresh_restated_aggregates(spark, folder, store_path)
    assert_same_rows([tuple(r) for r in rerun.collect()], want)


def test_snapshot_of_a_month_that_became_empty(spark, tmp_path):
    snaps = incremental.MonthlySnapshots(spark, str(tmp_path / "s"), incremental.DISTRICT_TOTALS_SCHEMA, ["month"])
    import datetime as dt

    jan = dt.date(2022, 1, 1)
    df = spark.createDataFrame([("DZ1", jan, "eggs", 1.0, 1)], incremental.DISTRICT_TOTALS_SCHEMA)
    snaps.replace(df.withColumn("total_weight", df.total_weight + 9), [(jan,)])
    snaps.replace(df, [(jan,)])
    again = incremental.MonthlySnapshots(spark, str(tmp_path / "s"), incremental.DISTRICT_TOTALS_SCHEMA, ["month"])
    assert [r["total_weight"] for r in again.read(["district_code", "month", "category"]).collect()] == [1.0]
    assert snaps.read(["district_code", "month", "category"]).count() == 1
    snaps.replace(df.limit(0), [(jan,)])
    assert snaps.read(["district_code", "month", "category"]).count() == 0


def test_an_upsert_writes_one_file_per_month(spark, folder, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as with large tables, rows come from many tasks
    try:
        store = incremental.CurrentTableStore(spark, str(tmp_path / "store"))
        store.upsert(curation.union_area_levels(tables.read_small(spark, folder), tables.read_mid(spark, folder)))
    finally:
        spark.conf.set(setting, before)
    months = [os.path.dirname(f) for f in files_under(store.rows_path) if "month=" in f]
    assert months and len(months) == len(set(months))
