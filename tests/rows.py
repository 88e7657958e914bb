"""Building small made-up raw tables for tests."""

from __future__ import annotations

import datetime as dt

from basketscope import model

T0 = dt.datetime(2022, 2, 10, 8, 0, 0)


def raw_row(area_id, month, delivery_id=1, loaded_at=T0, lad15cd="DZ1", num_transactions=10, **measures):
    """A raw delivered row; measures default to NULL, given as text like the supplier's."""
    values = {c: None for c in model.MEASURE_COLUMNS}
    for k, v in measures.items():
        values[model.measure_column(k)] = v
    return (
        area_id, month, delivery_id, loaded_at, lad15cd,
        *[values[c] for c in model.MEASURE_COLUMNS],
        num_transactions, 5, 1.0, 0.05,
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, model.RAW_SALES_SCHEMA)
