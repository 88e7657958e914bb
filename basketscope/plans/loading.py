"""Loads deliveries end to end into a folder of stored tables that stay in step.

A load takes every delivery that the load log doesn't list yet, and

* appends its newer rows to the current table,
* sets its unreadable measure cells aside,
* recomputes the district totals of the months it touches, and
* writes one log line per delivery: what it brought, and what it changed.

The log is written last and decides what counts.  A load that was stopped is
simply run again: rows already stored are not stored twice, cells set aside
by a load that never finished are not read, and the comparison leaves out
rows of deliveries that are not in the log.  Loading the same deliveries
again changes nothing.

All new deliveries are compared at once: for each area and month, a running
maximum over the deliveries gives the row that was current after each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.operators.hierarchy import level_codes
from basketscope.operators.latest import latest_per_key
from basketscope.plans import curation, quality
from basketscope.plans.districts import district_long, district_monthly_totals
from basketscope.plans.incremental import DISTRICT_TOTALS_SCHEMA, KEY, ORDER, CurrentTableStore, MonthlySnapshots
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir

COUNTS = ["raw_rows", "quarantined_cells", "unknown_areas", "new_keys", "changed_keys", "unchanged_keys", "current_rows"]
LOG_SCHEMA = "delivery_id long, load_order int, " + ", ".join(f"{c} long" for c in COUNTS) + ", load string"


def load_orders(raw: DataFrame, loaded: int = 0) -> DataFrame:
    """(``delivery_id``, ``load_order``) by first loading time, counted on from ``loaded``."""
    first = raw.groupBy("delivery_id").agg(F.min("loaded_at").alias("first"))  # one row per delivery from here on
    order = F.row_number().over(Window.orderBy("first", "delivery_id")) + loaded
    return first.select("delivery_id", order.cast("int").alias("load_order"))


def changes_per_delivery(keyed: DataFrame, before: DataFrame) -> DataFrame:
    """Per ``load_order`` the keys that were new, changed or unchanged.

    ``keyed`` has delivered rows with parsed measures and their ``load_order``; ``before`` has the rows
    that were current when the first of them came.
    """
    rows = keyed.unionByName(before.withColumn("load_order", F.lit(0)))
    rows = latest_per_key(rows.select(*KEY, "load_order", *ORDER, *model.MEASURE_COLUMNS), [*KEY, "load_order"], ORDER)
    state = F.max(F.struct(*ORDER, F.struct(*model.MEASURE_COLUMNS).alias("weights")))
    arrivals = Window.partitionBy(*KEY).orderBy("load_order")
    old = state.over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    new = state.over(arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    compared = rows.select("load_order", old.alias("old"), new.alias("new")).where(F.col("load_order") > 0)
    fresh, same = F.col("old").isNull(), F.col("old.weights").eqNullSafe(F.col("new.weights"))
    return compared.groupBy("load_order").agg(
        F.count_if(fresh).alias("new_keys"),
        F.count_if(~fresh & ~same).alias("changed_keys"),
        F.count_if(~fresh & same).alias("unchanged_keys"),
    )


class DeliveryStore:
    """The stored tables of loaded deliveries: current rows, quarantined cells, district totals and load log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.rows = CurrentTableStore(spark, f"{self.path}/current")
        self.totals = MonthlySnapshots(spark, f"{self.path}/district_totals", DISTRICT_TOTALS_SCHEMA, ["month"])
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{self.path}/log")

    def log(self) -> DataFrame:
        """One row per loaded delivery."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")

    def current(self) -> DataFrame:
        return self.rows.read()

    def district_totals(self) -> DataFrame:
        return self.totals.read(["district_code", "month", "category"])

    def quarantine(self) -> DataFrame:
        """The unreadable cells of all loaded deliveries."""
        loads = [r.load for r in self.log().select("load").distinct().collect()]
        paths = [f"{self.path}/quarantine/{load}" for load in loads]
        return self.spark.read.parquet(*paths).drop("load") if paths else None

    def load(self, small_raw: DataFrame, mid_raw: DataFrame, lookup: DataFrame) -> None:
        """Load every delivery of the raw rows that is not in the log yet."""
        logged = self.log().agg(F.max("load_order"), F.max("current_rows")).first()
        known = F.broadcast(self.log().select("delivery_id"))  # one row per delivery
        small, mid = (raw.join(known, "delivery_id", "left_anti").select(*raw.columns) for raw in (small_raw, mid_raw))
        # The rows are used several times, and parsing their text takes longest, so it is done once.
        work = new_work_dir(self.spark, "parsed_deliveries")
        curation.parse_measures(curation.normalised_rows(curation.union_area_levels(small, mid))).write.parquet(work)
        keyed = self.spark.read.parquet(work)
        parts = [tuple(r) for r in keyed.select("area_level", "month").distinct().collect()]
        if not parts:
            return
        name = uuid.uuid4().hex
        orders = load_orders(keyed, logged[0] or 0)
        cells = f"{self.path}/quarantine/{name}"
        quality.quarantine_measure_text(small, mid).write.parquet(cells)

        before = self.rows.stored_rows(parts).join(known, "delivery_id", "left_semi")
        columns = [*KEY, *ORDER, *model.MEASURE_COLUMNS]
        changes = changes_per_delivery(
            keyed.join(F.broadcast(orders), "delivery_id").select(*columns, "load_order"),
            latest_per_key(before.select(*columns), KEY, ORDER),
        )
        areas = keyed.select("delivery_id", "area_level", "area_id").distinct()
        unknown = areas.join(level_codes(lookup), ["area_level", "area_id"], "left_anti")
        counted = [
            keyed.groupBy("delivery_id").agg(F.count("*").alias("raw_rows")),
            self.spark.read.parquet(cells).groupBy("delivery_id").agg(F.count("*").alias("quarantined_cells")),
            unknown.groupBy("delivery_id").agg(F.count("*").alias("unknown_areas")),
        ]
        log = orders.join(changes, "load_order")
        for counts in counted:
            log = log.join(counts, "delivery_id", "left")
        so_far = F.sum("new_keys").over(Window.orderBy("load_order")) + (logged[1] or 0)
        log = log.withColumn("current_rows", so_far).withColumn("load", F.lit(name)).fillna(0)
        # Compared before the rows below are stored, but written after everything else.
        lines = self.spark.createDataFrame(log.select("delivery_id", "load_order", *COUNTS, "load").collect(), LOG_SCHEMA)

        self.rows.upsert_parsed(keyed, parts)
        months = [(level, month) for level, month in parts if level == model.SMALL]
        if months:
            self.totals.replace(district_monthly_totals(district_long(self.rows.read(months))), [(m,) for _, m in months])
        lines.coalesce(1).write.mode("append").parquet(f"{self.path}/log")


def load_all_deliveries(spark: SparkSession, directory: str, store_path: str | None = None) -> DataFrame:
    """Load all deliveries of ``directory`` that the store doesn't have, and return its load log."""
    store = DeliveryStore(spark, store_path or new_work_dir(spark, "deliveries"))
    store.load(tables.read_small(spark, directory), tables.read_mid(spark, directory), tables.read_area_lookup(spark, directory))
    return store.log().drop("load")


# -- reference SQL (DuckDB) -------------------------------------------------------

_PARSED = ", ".join(f"{c} := {curation.sql_parse(c)}" for c in model.MEASURE_COLUMNS)
_UNREADABLE = " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND ({curation.sql_parse(c)}) IS NULL THEN 1 ELSE 0 END" for c in model.MEASURE_COLUMNS
)
LOAD_ALL_DELIVERIES_SQL = f"""
WITH tagged AS (
    SELECT 'small' AS area_level, * FROM grocery_small UNION ALL BY NAME SELECT 'mid' AS area_level, * FROM grocery_mid
),
orders AS (
    SELECT delivery_id, CAST(row_number() OVER (ORDER BY min(loaded_at), delivery_id) AS INTEGER) AS load_order
    FROM tagged GROUP BY delivery_id
),
keyed AS (
    SELECT t.delivery_id, load_order, area_level, upper({curation.sql_trim('area_id')}) AS code, month, {_UNREADABLE} AS bad,
           {{'at': loaded_at, 'delivery': t.delivery_id, 'raw': area_id}} AS place, struct_pack({_PARSED}) AS weights
    FROM tagged t JOIN orders USING (delivery_id)
),
arrivals AS (
    SELECT area_level, code, month, load_order, max(place) AS place, arg_max(weights, place) AS weights
    FROM keyed GROUP BY ALL
),
compared AS (
    SELECT load_order,
           (SELECT arg_max(b.weights, b.place) FROM arrivals b
            WHERE (b.area_level, b.code, b.month) = (a.area_level, a.code, a.month) AND b.load_order < a.load_order) AS old,
           (SELECT arg_max(b.weights, b.place) FROM arrivals b
            WHERE (b.area_level, b.code, b.month) = (a.area_level, a.code, a.month) AND b.load_order <= a.load_order) AS new
    FROM arrivals a
),
changes AS (
    SELECT load_order, count(*) FILTER (old IS NULL) AS new_keys,
           count(*) FILTER (old IS NOT NULL AND old IS DISTINCT FROM new) AS changed_keys,
           count(*) FILTER (old IS NOT NULL AND old IS NOT DISTINCT FROM new) AS unchanged_keys
    FROM compared GROUP BY load_order
),
codes AS (
    SELECT 'small' AS area_level, lsoa11cd AS code FROM area_lookup UNION SELECT 'mid', msoa11cd FROM area_lookup
)
SELECT delivery_id, load_order, count(*) AS raw_rows, CAST(sum(bad) AS BIGINT) AS quarantined_cells,
       count(DISTINCT (area_level, code)) FILTER ((area_level, code) NOT IN (SELECT (area_level, code) FROM codes)) AS unknown_areas,
       any_value(new_keys) AS new_keys, any_value(changed_keys) AS changed_keys, any_value(unchanged_keys) AS unchanged_keys,
       CAST((SELECT sum(c.new_keys) FROM changes c WHERE c.load_order <= k.load_order) AS BIGINT) AS current_rows
FROM keyed k JOIN changes USING (load_order) GROUP BY delivery_id, load_order
"""
