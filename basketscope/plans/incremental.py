"""Keeping a stored current table and its monthly totals up to date, delivery by delivery.

The stored current table lives in a folder as append-only Parquet,
partitioned by level and month.  An upsert appends only the delivered
rows that beat the stored row of their key (later ``loaded_at``, then
larger ``delivery_id``, then larger raw code); reading takes the latest
row per key, so the folder always reads as the current table.  Nothing
is ever rewritten or removed:

* re-applying a delivery appends nothing, so the table is unchanged;
* a run stopped between writing rows and recording progress re-applies
  that delivery on restart, which again appends nothing new;
* an upsert reads only the stored partitions of the months it carries.

Monthly aggregates derived from the table (district totals, category
totals) are kept as versioned snapshots per month: when a delivery
touches a month, that month's aggregate is recomputed from the stored
rows and appended under a higher version; reading takes the latest
version of every month.  Other months are not touched.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketscope import model
from basketscope.operators.latest import latest_per_key
from basketscope.plans import curation
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir

KEY = ["area_level", "area_id", "month"]
ORDER = ["loaded_at", "delivery_id", "raw_area_id"]

_CURRENT_TYPES = {
    "area_level": T.StringType(),
    "area_id": T.StringType(),
    "month": T.DateType(),
    "lad15cd": T.StringType(),
    **{c: T.DoubleType() for c in model.MEASURE_COLUMNS},
    "num_transactions": T.LongType(),
    "area_sq_km": T.DoubleType(),
    "representativeness": T.DoubleType(),
    "num_customers": T.LongType(),
    "delivery_id": T.LongType(),
    "loaded_at": T.TimestampType(),
}
STORED_COLUMNS = [*model.CURRENT_COLUMNS, "raw_area_id"]
STORED_SCHEMA = T.StructType(
    [T.StructField(c, _CURRENT_TYPES[c]) for c in model.CURRENT_COLUMNS] + [T.StructField("raw_area_id", T.StringType())]
)


def partition_filter(parts: Iterable[tuple[str, object]]) -> object:
    """A predicate selecting the given (area_level, month) partitions; prunes the scan."""
    cond = F.lit(False)
    for level, month in parts:
        cond = cond | ((F.col("area_level") == F.lit(level)) & (F.col("month") == F.lit(month)))
    return cond


class CurrentTableStore:
    """A stored current table of both levels, upserted one delivery (or batch) at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_path = f"{self.path}/rows"
        self.applied_path = f"{self.path}/applied"
        # Create the folders with their schemas; an existing store is left as it is.
        spark.createDataFrame([], STORED_SCHEMA).write.mode("ignore").partitionBy("area_level", "month").parquet(
            self.rows_path
        )
        spark.createDataFrame([], "delivery_id bigint").write.mode("ignore").parquet(self.applied_path)

    def stored_rows(self, parts: Sequence[tuple[str, object]] | None = None) -> DataFrame:
        df = self.spark.read.schema(STORED_SCHEMA).parquet(self.rows_path)
        return df if parts is None else df.where(partition_filter(parts))

    def read(self, parts: Sequence[tuple[str, object]] | None = None) -> DataFrame:
        """The current table (or some of its level-month partitions)."""
        latest = latest_per_key(self.stored_rows(parts), KEY, ORDER)
        return latest.select(*model.CURRENT_COLUMNS)

    def upsert(self, tagged_raw: DataFrame, parts: Sequence[tuple[str, object]] | None = None) -> list[tuple[str, object]]:
        """Apply delivered raw rows (with ``area_level``); return the partitions they touch.

        A delivered row is appended unless the store already holds a row
        of its key that is as new or newer: one anti join against the
        stored rows of the touched partitions, then an append of the latest
        row of each key, so copies are not stored.
        ``parts`` may name the (level, month) partitions the rows belong
        to when the caller knows them; otherwise they are found with a
        small distinct query (at most levels x months values).
        """
        keyed = curation.normalised_rows(tagged_raw)
        if parts is None:
            parts = [(r[0], r[1]) for r in keyed.select("area_level", "month").distinct().collect()]
        if parts:
            self.upsert_parsed(curation.parse_measures(keyed), parts)
        return list(parts)

    def upsert_parsed(self, rows: DataFrame, parts: Sequence[tuple[str, object]]) -> None:
        """``upsert`` of rows whose codes are normalised and measures parsed already; they belong to ``parts``."""
        incoming = rows.select(*STORED_COLUMNS).alias("i")
        stored = self.stored_rows(parts).select(*KEY, F.struct(*ORDER).alias("_stored")).alias("s")
        on = [F.col(f"i.{k}") == F.col(f"s.{k}") for k in KEY]
        on.append(F.col("s._stored") >= F.struct(*[F.col(f"i.{c}") for c in ORDER]))
        newer = latest_per_key(incoming.join(stored, on, "left_anti"), KEY, ORDER).select(*STORED_COLUMNS)
        # Few tasks write each month's folder, so files don't multiply with the tasks.
        newer.hint("rebalance", "area_level", "month").write.mode("append").partitionBy("area_level", "month").parquet(self.rows_path)

    def applied_ids(self) -> set[int]:
        """Ids recorded as applied (one per delivery: bounded metadata)."""
        df = self.spark.read.schema("delivery_id bigint").parquet(self.applied_path)
        return {r[0] for r in df.distinct().collect()}

    def mark_applied(self, delivery_ids: Sequence[int]) -> None:
        """Record deliveries as applied, after their rows were upserted."""
        rows = [(int(i),) for i in delivery_ids]
        self.spark.createDataFrame(rows, "delivery_id bigint").write.mode("append").parquet(self.applied_path)


class MonthlySnapshots:
    """A monthly aggregate kept as versioned snapshots per partition.

    ``partition_cols`` identify a snapshot unit (for example month, or
    level and month); ``replace`` appends a new version of the units in
    a DataFrame and ``read`` returns the latest version of every unit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_cols = list(partition_cols)
        self.schema = T.StructType(list(schema.fields) + [T.StructField("_version", T.LongType())])
        empty = spark.createDataFrame([], self.schema).withColumn("_marker", F.lit(True))
        empty.write.mode("ignore").partitionBy(*self.partition_cols).parquet(self.path)

    def next_version(self) -> int:
        """One more than the highest version stored, so the newest write always wins."""
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        return (stored.agg(F.max("_version")).first()[0] or 0) + 1

    def replace(self, df: DataFrame, units: Sequence[tuple]) -> None:
        """Store ``df`` as the new content of ``units`` (tuples of partition values).

        One marker row per unit is written with the data, so a unit whose
        new content is empty still gets a new version.
        """
        names = [f.name for f in self.schema.fields if f.name != "_version"]
        data = df.select(*names).withColumn("_marker", F.lit(False))
        marker_rows = [dict(zip(self.partition_cols, u)) for u in units]
        markers = self.spark.createDataFrame(
            [tuple(m.get(n) for n in names) for m in marker_rows],
            T.StructType([f for f in self.schema.fields if f.name != "_version"]),
        ).withColumn("_marker", F.lit(True))
        out = data.unionByName(markers).withColumn("_version", F.lit(self.next_version()).cast("long"))
        out.hint("rebalance", *self.partition_cols).write.mode("append").partitionBy(*self.partition_cols).parquet(self.path)

    def read(self, key_cols: Sequence[str]) -> DataFrame:
        """Latest version of every unit; ``key_cols`` identify a row within a unit."""
        stored_schema = T.StructType(list(self.schema.fields) + [T.StructField("_marker", T.BooleanType())])
        df = self.spark.read.schema(stored_schema).parquet(self.path)
        latest = df.groupBy(*self.partition_cols).agg(F.max("_version").alias("_version"))
        current = df.join(latest, [*self.partition_cols, "_version"], "left_semi").where(~F.col("_marker"))
        value_cols = [c for c in self.schema.names if c not in key_cols and c != "_version"]
        return current.select(*key_cols, *value_cols).select(*[c for c in self.schema.names if c != "_version"])


# -- applying the delivery log --------------------------------------------------


def ordered_deliveries(deliveries: DataFrame) -> list:
    """The delivery log in arrival order (one row per delivered file: bounded metadata)."""
    return deliveries.select("delivery_id", "area_level", "month", "delivered_at").orderBy(
        "delivered_at", "delivery_id"
    ).collect()


def delivery_waves(ordered: Sequence, skip: set[int] = frozenset()) -> list[list]:
    """Split the delivery log, in arrival order, into waves of deliveries on disjoint partitions.

    Upserts of different (level, month) partitions touch different keys
    and commute, so applying a wave at once gives exactly the table that
    applying its deliveries one after the other gives.  A delivery that
    touches a partition already in the current wave starts a new wave,
    so deliveries of the same partition are always applied in order.
    """
    waves: list[list] = []
    current: list = []
    seen: set = set()
    for d in ordered:
        if d["delivery_id"] in skip:
            continue
        part = (d["area_level"], d["month"])
        if part in seen:
            waves.append(current)
            current, seen = [], set()
        current.append(d)
        seen.add(part)
    if current:
        waves.append(current)
    return waves


def wave_rows(small_raw: DataFrame, mid_raw: DataFrame, wave: Sequence) -> tuple[DataFrame, list[tuple[str, object]]]:
    """Raw rows of a wave's deliveries, tagged by level, and the partitions they touch."""
    parts = [(model.SUPPLIER_TO_LEVEL[d["area_level"]], d["month"]) for d in wave]
    frames = []
    for level, raw in ((model.SMALL, small_raw), (model.MID, mid_raw)):
        own = [d for d in wave if model.SUPPLIER_TO_LEVEL[d["area_level"]] == level]
        if own:
            # One month per delivery: rows of its other months, if any, are not in the log.
            logged = [(F.col("month") == d["month"]) & (F.col("delivery_id") == d["delivery_id"]) for d in own]
            months = F.col("month").isin(sorted({d["month"] for d in own}))  # reaches the scan
            frames.append(curation.tag_level(raw.where(months & functools.reduce(operator.or_, logged)), level))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows, parts


def unlogged_rows(small_raw: DataFrame, mid_raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Raw rows whose delivery the log does not name with their level and month, tagged by level."""
    level = F.when(F.col("area_level") == model.LEVEL_TO_SUPPLIER[model.SMALL], model.SMALL).otherwise(model.MID)
    logged = deliveries.select("delivery_id", "month", level.alias("area_level")).distinct()
    rows = curation.union_area_levels(small_raw, mid_raw)
    return rows.join(F.broadcast(logged), ["delivery_id", "month", "area_level"], "left_anti").select(*rows.columns)


def merge_restated_deliveries(
    spark: SparkSession,
    directory: str,
    store_path: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Upsert every delivery of the log into a stored current table, in arrival order.

    Rows of deliveries that the log does not name are applied last.

    Deliveries already recorded as applied are skipped, so a run that
    was stopped resumes where it left off; ``stop_after`` stops after
    that many waves.  Returns the stored table.
    """
    store = CurrentTableStore(spark, store_path or new_work_dir(spark, "current_table"))
    small_raw, mid_raw = tables.read_small(spark, directory), tables.read_mid(spark, directory)
    deliveries = tables.read_deliveries(spark, directory)
    ordered = ordered_deliveries(deliveries)
    for n, wave in enumerate(delivery_waves(ordered, store.applied_ids())):
        if stop_after is not None and n >= stop_after:
            break
        rows, parts = wave_rows(small_raw, mid_raw, wave)
        store.upsert(rows, parts)
        store.mark_applied([d["delivery_id"] for d in wave])
    else:
        store.upsert(unlogged_rows(small_raw, mid_raw, deliveries))
    return store.read()


DISTRICT_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("district_code", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_weight", T.DoubleType()),
        T.StructField("reporting_areas", T.LongType()),
    ]
)


def refresh_restated_aggregates(
    spark: SparkSession,
    directory: str,
    store_path: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Keep stored district monthly totals correct while deliveries arrive.

    Small-area deliveries are upserted into a stored current table (in
    waves, as ``merge_restated_deliveries``); then the district totals of
    the months they carry are recomputed from the stored rows of those
    months only and replace those months' stored totals.  Mid-area
    deliveries do not enter district totals and leave them as they are.
    Returns the stored totals after the last delivery.
    """
    from basketscope.plans.districts import district_long, district_monthly_totals

    root = (store_path or new_work_dir(spark, "district_totals")).rstrip("/")
    store = CurrentTableStore(spark, f"{root}/current")
    totals = MonthlySnapshots(spark, f"{root}/totals", DISTRICT_TOTALS_SCHEMA, ["month"])
    small_raw, mid_raw = tables.read_small(spark, directory), tables.read_mid(spark, directory)
    small_code = model.LEVEL_TO_SUPPLIER[model.SMALL]
    deliveries = tables.read_deliveries(spark, directory)
    ordered = [d for d in ordered_deliveries(deliveries) if d["area_level"] == small_code]
    done = store.applied_ids()

    def refresh(parts):
        month_totals = district_monthly_totals(district_long(store.read(parts)))
        totals.replace(month_totals, [(m,) for _, m in parts])

    for n, wave in enumerate(delivery_waves(ordered, done)):
        if stop_after is not None and n >= stop_after:
            break
        rows, parts = wave_rows(small_raw, mid_raw, wave)
        store.upsert(rows, parts)
        refresh(parts)
        store.mark_applied([d["delivery_id"] for d in wave])
    else:
        parts = store.upsert(unlogged_rows(small_raw, mid_raw.limit(0), deliveries))
        if parts:
            refresh(parts)
    return totals.read(["district_code", "month", "category"])
