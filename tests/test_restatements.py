"""Changed answers against two separate reports, with and without the restated deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketscope import model
from basketscope.plans import curation, questions, restatements
from basketscope.functions.months import add_months, period
from basketscope.sources import tables
from tests.deliveries_fixture import JAN, write_tables


def report(spark, folder, start, without=()):
    p = period(start.year, start.month)
    raw = [read(spark, folder, p).where(~F.col("delivery_id").isin(list(without))) for read in (tables.read_small, tables.read_mid)]
    long = curation.long_rows(curation.curate_monthly_sales(*raw), model.DEFAULT_CATEGORIES)
    rows = questions.quarter_sales_report(long, tables.read_area_lookup(spark, folder)).collect()
    return {tuple(r)[:4]: r.value for r in rows}


def expected(spark, folder):
    log = tables.read_deliveries(spark, folder).where("delivery_seq = 2").collect()
    found = set()
    for month in {d.month for d in log}:
        ids = [d.delivery_id for d in log if d.month == month]
        for start in (add_months(month, -n) for n in range(3)):
            new, old = report(spark, folder, start), report(spark, folder, start, ids)
            for answer in new.keys() | old.keys():
                a, b = old.get(answer), new.get(answer)
                if None in (a, b) or round(a, 6) != round(b, 6):
                    found.add((month, start, *answer, a and round(a, 5), b and round(b, 5)))
    return found


def found(spark, folder):
    rows = restatements.restatement_impact_on_questions(spark, folder).collect()
    got = [(*tuple(r)[:6], *(v and round(v, 5) for v in tuple(r)[6:])) for r in rows]
    assert len(got) == len(set(got))
    return set(got)


def test_a_correction_of_january(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"))
    got = found(spark, folder)
    assert got == expected(spark, folder)
    nov, dec = dt.date(2021, 11, 1), dt.date(2021, 12, 1)
    # LS3 lost its figure, so M2's winner has no known child; LS1 rose from 1 to 1.5 in every period of January.
    assert {x[1] for x in got} == {nov, dec, JAN}
    assert (JAN, nov, "q3", "eggs", JAN, "LS3", 3.0, None) in got


@pytest.mark.parametrize("tables_name", ["odd"])
def test_changes_equal_two_reports(spark, data_root, tables_name):
    folder = f"{data_root}/{tables_name}"
    got = found(spark, folder)
    assert got and got == expected(spark, folder)
