"""A tiny made-up delivery log: first deliveries, a restatement and an identical second delivery."""

from __future__ import annotations

import datetime as dt

from basketscope import model
from tests.rows import raw_frame, raw_row

JAN, FEB = dt.date(2022, 1, 1), dt.date(2022, 2, 1)


def t(day, hour=0):
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=day, hours=hour)


# delivery_id, file_name, area_level, month, delivered_at, delivery_seq
DELIVERIES = [
    (101, "Jan_lsoa_grocery.csv", "lsoa", JAN, t(40), 1),
    (102, "Jan_msoa_grocery.csv", "msoa", JAN, t(41), 1),
    (201, "Feb_lsoa_grocery.csv", "lsoa", FEB, t(70), 1),
    (202, "Feb_msoa_grocery.csv", "msoa", FEB, t(71), 1),
    (103, "Jan_lsoa_grocery_v2.csv", "lsoa", JAN, t(120), 2),
    (203, "Feb_lsoa_grocery.csv", "lsoa", FEB, t(150), 3),
]

SMALL_ROWS = [
    raw_row("LS1", JAN, 101, t(40, 1), "DZ1", eggs="1", grains="5"),
    raw_row("LS1", JAN, 101, t(40, 1), "DZ1", eggs="1", grains="5"),
    raw_row("ls2 ", JAN, 101, t(40, 2), "DZ1", eggs="2", grains="n/a"),
    raw_row("LS3", JAN, 101, t(40, 3), "DZ2", eggs="3"),
    raw_row("LS1", FEB, 201, t(70, 1), "DZ1", eggs="4"),
    raw_row("LS2", FEB, 201, t(70, 2), "DZ1", eggs=" 5 "),
    raw_row("LS1", JAN, 103, t(120, 1), "DZ1", eggs="1.5", grains="5"),
    raw_row("LS3", JAN, 103, t(120, 2), "DZ2", eggs=None),
    raw_row("LS1", FEB, 203, t(150, 1), "DZ1", eggs="4"),
    raw_row("LS2", FEB, 203, t(150, 2), "DZ1", eggs=" 5 "),
]

MID_ROWS = [
    raw_row("MS1", JAN, 102, t(41, 1), "DZ1", eggs="3"),
    raw_row("MS2", JAN, 102, t(41, 2), "DZ2", eggs="3"),
    raw_row("MS1", FEB, 202, t(71, 1), "DZ1", eggs="9"),
]


def write_tables(spark, folder: str) -> str:
    """Write the made-up tables as ``<folder>/<name>.parquet``; return the folder."""
    raw_frame(spark, SMALL_ROWS).coalesce(1).write.parquet(f"{folder}/grocery_small.parquet")
    raw_frame(spark, MID_ROWS).coalesce(1).write.parquet(f"{folder}/grocery_mid.parquet")
    spark.createDataFrame(DELIVERIES, model.DELIVERIES_SCHEMA).coalesce(1).write.parquet(f"{folder}/deliveries.parquet")
    lookup = [("LS1", "MS1", "A 001A", "A 001", "DZ1", "Ashby"), ("LS2", "MS1", "A 001B", "A 001", "DZ1", "Ashby"),
              ("LS3", "MS2", "B 001A", "B 001", "DZ2", "Bexley")]
    spark.createDataFrame(lookup, model.AREA_LOOKUP_SCHEMA).coalesce(1).write.parquet(f"{folder}/area_lookup.parquet")
    spark.createDataFrame([("DZ1", "Ashby", "South", 1000), ("DZ2", "Bexley", "North", 2000)], model.DISTRICTS_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/districts.parquet")
    return folder


def land(spark, landing: str, level: str, rows) -> None:
    """Append made-up raw rows to a landing folder, one sub-folder per delivery."""
    df = raw_frame(spark, rows)
    df.repartition("delivery_id").write.mode("append").partitionBy("delivery_id").parquet(f"{landing}/{level}")

