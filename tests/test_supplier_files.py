"""Deliveries of text files in the supplier's layout, made up for the tests."""

import csv
import datetime as dt

import pytest

from basketscope import model
from basketscope.sources.supplier_csv import EXPORT_COLUMNS, load_supplier_files
from basketscope.sources.tables import SchemaMismatch


def deliver(folder, delivery, name, rows, columns=tuple(EXPORT_COLUMNS)):
    """Write rows (dicts; missing cells are empty) as one delivered file."""
    place = folder / str(delivery)
    place.mkdir(exist_ok=True)
    with open(place / name, "w", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)


def test_files_are_dated_by_name_and_bound_by_header(spark, tmp_path):
    row = {"area_id": " ls1", "f_eggs_weight": "1.5", "f_wine_weight": " 2 ", "num_transactions": "7"}
    odd = {"area_id": "ls2", "f_eggs_weight": 'n/a, or "none"\nat all', "f_wine_weight": "3", "num_transactions": "x"}
    deliver(tmp_path, 11, "Nov_lsoa_grocery.csv", [row, odd, row])
    deliver(tmp_path, 12, "Jan_msoa_grocery.csv", [row], ["extra", *reversed(EXPORT_COLUMNS)])
    deliver(tmp_path, 13, "Jan_msoa_grocery_v2.csv", [row])
    deliver(tmp_path, 14, "Mar_lsoa_grocery.csv", [row])
    deliver(tmp_path, 14, "notes.csv", [row])
    found = load_supplier_files(spark, str(tmp_path), 2022, 11)
    assert found.columns == ["delivery_id", "area_level", "month", *EXPORT_COLUMNS]
    short = found.select("delivery_id", "area_level", "month", "area_id", "f_eggs_weight", "f_wine_weight", "num_transactions")
    nov, jan = dt.date(2022, 11, 1), dt.date(2023, 1, 1)
    assert sorted(map(tuple, short.collect())) == [
        (11, model.SMALL, nov, "LS1", 1.5, 2.0, 7), (11, model.SMALL, nov, "LS1", 1.5, 2.0, 7),
        (11, model.SMALL, nov, "LS2", None, 3.0, None),
        (12, model.MID, jan, "LS1", 1.5, 2.0, 7), (13, model.MID, jan, "LS1", 1.5, 2.0, 7),
    ]


def test_a_file_without_a_needed_column_fails(spark, tmp_path):
    deliver(tmp_path, 1, "Jan_lsoa_grocery.csv", [{"area_id": "LS1"}])
    deliver(tmp_path, 2, "Feb_lsoa_grocery.csv", [{"area_id": "LS1"}], [c for c in EXPORT_COLUMNS if c != "f_fish_weight"])
    with pytest.raises(SchemaMismatch, match="Feb_lsoa_grocery.csv.*f_fish_weight"):
        load_supplier_files(spark, str(tmp_path))
    assert load_supplier_files(spark, str(tmp_path), start_month=3).count() == 0


@pytest.mark.parametrize("month", [0, 13])
def test_a_start_month_must_exist(spark, tmp_path, month):
    with pytest.raises(ValueError):
        load_supplier_files(spark, str(tmp_path), start_month=month)
