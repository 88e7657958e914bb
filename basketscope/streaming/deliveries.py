"""Ingesting delivered rows continuously with Structured Streaming.

Delivered rows land as Parquet files in one landing folder per level.
A streaming query reads both folders (file sources, oldest files first),
and every micro-batch is upserted into a stored current table
(``incremental.CurrentTableStore``).  Optionally the monthly category
totals of the months a batch touched are recomputed from the stored rows
and stored as a new version of those months.

Why it survives stops and lost executors:

* progress (which files were read) is recorded in the query's
  checkpoint folder, so a restarted query continues with the files it
  had not committed;
* a batch that was written but not committed is replayed with the same
  rows, and the upsert of rows already stored appends nothing;
* no watermark is set, so a restatement that lands months later still
  replaces the earlier figures, and nothing is dropped as late.

The stream's state is the stored table itself, not an in-memory state
store, so it grows with the table on durable storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketscope import model
from basketscope.plans import curation
from basketscope.plans.incremental import CurrentTableStore, MonthlySnapshots

CATEGORY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("area_level", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_weight", T.DoubleType()),
        T.StructField("reporting_areas", T.LongType()),
    ]
)


def delivered_stream(spark: SparkSession, small_landing: str, mid_landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream of tagged raw rows."""

    def source(path: str) -> DataFrame:
        reader = spark.readStream.schema(model.RAW_SALES_SCHEMA).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.parquet(path)

    return curation.tag_level(source(small_landing), model.SMALL).unionByName(
        curation.tag_level(source(mid_landing), model.MID)
    )


def category_totals(current: DataFrame) -> DataFrame:
    """Total weight and reporting areas per level, month and category of current rows."""
    long = curation.long_rows(current)
    return long.groupBy("area_level", "month", "category").agg(
        F.sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("reporting_areas")
    )


class DeliveryStream:
    """The stored outputs of a delivery stream rooted at ``store_path``."""

    def __init__(self, spark: SparkSession, store_path: str, with_totals: bool = False):
        self.store_path = store_path.rstrip("/")
        self.store = CurrentTableStore(spark, f"{self.store_path}/current")
        self.totals = (
            MonthlySnapshots(spark, f"{self.store_path}/category_totals", CATEGORY_TOTALS_SCHEMA, ["area_level", "month"])
            if with_totals
            else None
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch; refresh the totals of the months it touched."""
        parts = self.store.upsert(batch)
        if self.totals is not None and parts:
            self.totals.replace(category_totals(self.store.read(parts)), parts)

    def current(self) -> DataFrame:
        return self.store.read()

    def category_totals(self) -> DataFrame:
        if self.totals is None:
            raise ValueError("this stream does not keep category totals")
        return self.totals.read(["area_level", "month", "category"])


def start_delivery_stream(
    spark: SparkSession,
    small_landing: str,
    mid_landing: str,
    store_path: str,
    checkpoint_path: str,
    with_totals: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, DeliveryStream]:
    """Start the ingest stream; returns the running query and its stored outputs.

    ``available_now`` processes everything that has landed and stops;
    otherwise the query polls every ``processing_time``.
    """
    outputs = DeliveryStream(spark, store_path, with_totals)
    writer = (
        delivered_stream(spark, small_landing, mid_landing, max_files_per_trigger)
        .writeStream.foreachBatch(outputs.apply_batch)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"deliveries_{abs(hash(store_path)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), outputs


def run_until_caught_up(
    spark: SparkSession,
    small_landing: str,
    mid_landing: str,
    store_path: str,
    checkpoint_path: str,
    with_totals: bool = False,
    max_files_per_trigger: int | None = None,
) -> DeliveryStream:
    """Process everything that has landed, then stop; safe to call again after more lands."""
    query, outputs = start_delivery_stream(
        spark, small_landing, mid_landing, store_path, checkpoint_path, with_totals,
        available_now=True, max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return outputs


# -- reference SQL (DuckDB) -------------------------------------------------------

STREAM_RUNNING_CATEGORY_TOTALS_SQL = f"""
WITH {curation.CURRENT_ROWS_CTES}
SELECT area_level, month, category, sum(weight) AS total_weight, count(*) AS reporting_areas
FROM long_rows GROUP BY area_level, month, category
"""
