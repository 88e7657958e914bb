"""The delivery stream: restarts, late restatements, repeats and replayed batches."""

from basketscope import model
from basketscope.plans import curation
from basketscope.streaming.deliveries import DeliveryStream, category_totals, run_until_caught_up
from tests.deliveries_fixture import MID_ROWS, SMALL_ROWS, land
from tests.frames import assert_same_rows
from tests.rows import raw_frame


def curated(spark, small, mid):
    return curation.curate_monthly_sales(raw_frame(spark, small), raw_frame(spark, mid))


def test_stream_restart_with_late_restatement(spark, tmp_path):
    landing, store, cp = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "cp")
    first_small = [r for r in SMALL_ROWS if r[2] in (101, 201)]
    late_small = [r for r in SMALL_ROWS if r[2] in (103, 203)]
    land(spark, landing, model.SMALL, first_small)
    land(spark, landing, model.MID, MID_ROWS)
    args = (spark, f"{landing}/{model.SMALL}", f"{landing}/{model.MID}", store, cp)

    out = run_until_caught_up(*args, with_totals=True, max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in out.current().collect()], [tuple(r) for r in curated(spark, first_small, MID_ROWS).collect()])

    # The stop: a restatement of January and an identical repeat of February land months later.
    land(spark, landing, model.SMALL, late_small)
    out = run_until_caught_up(*args, with_totals=True, max_files_per_trigger=1)
    want = curated(spark, SMALL_ROWS, MID_ROWS)
    assert_same_rows([tuple(r) for r in out.current().collect()], [tuple(r) for r in want.collect()])
    assert_same_rows([tuple(r) for r in out.category_totals().collect()], [tuple(r) for r in category_totals(want).collect()])

    # Restarting with nothing new changes nothing.
    again = run_until_caught_up(*args, with_totals=True, max_files_per_trigger=1)
    assert again.store.stored_rows().count() == out.store.stored_rows().count()


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    outputs = DeliveryStream(spark, str(tmp_path / "store"), with_totals=True)
    batch = curation.union_area_levels(raw_frame(spark, SMALL_ROWS), raw_frame(spark, MID_ROWS))
    outputs.apply_batch(batch, 0)
    stored = outputs.store.stored_rows().count()
    outputs.apply_batch(batch, 0)
    outputs.apply_batch(batch, 1)
    assert outputs.store.stored_rows().count() == stored
    want = curated(spark, SMALL_ROWS, MID_ROWS)
    assert_same_rows([tuple(r) for r in outputs.category_totals().collect()], [tuple(r) for r in category_totals(want).collect()])
