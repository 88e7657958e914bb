"""Deliveries loaded in one go, in steps, twice, and after a stop."""

import pytest

from basketscope.plans import curation, districts, loading, quality
from basketscope.sources import tables
from tests.deliveries_fixture import write_tables
from tests.frames import assert_same_rows, duck_connection, duck_rows


def contents(store):
    return [sorted(map(tuple, df.collect()), key=repr) for df in (store.log(), store.current(), store.district_totals(), store.quarantine())]


def read(spark, folder):
    return tables.read_small(spark, folder), tables.read_mid(spark, folder), tables.read_area_lookup(spark, folder)


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_log_and_tables_agree(spark, data_root, tmp_path, name):
    folder = write_tables(spark, str(tmp_path / "tables")) if name == "made up" else f"{data_root}/odd"
    log = loading.load_all_deliveries(spark, folder, str(tmp_path / "store"))
    names, want = duck_rows(duck_connection(folder), loading.LOAD_ALL_DELIVERIES_SQL)
    rows = log.orderBy("load_order").collect()
    assert log.columns == names
    assert_same_rows([tuple(r) for r in rows], want)
    assert sum(r.new_keys for r in rows) == rows[-1].current_rows

    store = loading.DeliveryStore(spark, str(tmp_path / "store"))
    small, mid, _ = read(spark, folder)
    assert_same_rows(store.current().collect(), curation.curate_monthly_sales(small, mid).collect())
    assert_same_rows(store.district_totals().collect(), districts.district_monthly_totals_job(spark, folder).collect())
    assert_same_rows(store.quarantine().collect(), quality.quarantine_measure_text(small, mid).collect())
    before = contents(store)
    loading.load_all_deliveries(spark, folder, str(tmp_path / "store"))
    assert contents(store) == before


def test_steps_and_a_stop_give_the_same_tables(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, str(tmp_path / "tables"))
    small, mid, lookup = read(spark, folder)
    whole = loading.DeliveryStore(spark, str(tmp_path / "whole"))
    whole.load(small, mid, lookup)
    steps = loading.DeliveryStore(spark, str(tmp_path / "steps"))
    steps.load(small.where("delivery_id = 101"), mid.where("delivery_id = 102"), lookup)

    def stop(*_):
        raise RuntimeError("stopped")

    # The second load stores its rows, but is stopped before it writes its log.
    with monkeypatch.context() as patched:
        patched.setattr(steps.totals, "replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            steps.load(small, mid, lookup)
    assert steps.log().count() == 2
    steps.load(small, mid, lookup)
    unnamed = lambda store: [[x[:-1] for x in contents(store)[0]], *contents(store)[1:]]
    assert unnamed(steps) == unnamed(whole)


def test_measures_are_parsed_once(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, str(tmp_path / "tables"))
    parsed, parse = [], curation.parse_measures
    monkeypatch.setattr(curation, "parse_measures", lambda rows: parsed.append(1) or parse(rows))
    assert loading.load_all_deliveries(spark, folder, str(tmp_path / "store")).count() == 6
    assert len(parsed) == 1
