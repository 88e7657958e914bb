"""Data-quality reports on the delivered rows and the area lookup.

These jobs find what is wrong before the analyses rely on it: measure
text that is not a number, deliveries with copies, unknown or missing
areas, codes with ambiguous parents, district names that disagree with
the district dimension, gaps in an area's reporting, and what each
restatement changed.  All of them are aggregations, anti joins and
windows partitioned by area; none of them collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.measures import normalise_area_code, parse_measure, readability, strip_edges
from basketscope.operators.hierarchy import level_codes
from basketscope.plans import curation
from basketscope.sources import tables
from basketscope.sources.workspace import new_work_dir


def _raw_cells(tagged_raw: DataFrame, keep: list[str]) -> DataFrame:
    """One row per raw row and measure column: ``column_name`` and its ``raw_value`` text."""
    return tagged_raw.unpivot(keep, model.MEASURE_COLUMNS, "column_name", "raw_value")


def quarantine_measure_text(small_raw: DataFrame, mid_raw: DataFrame) -> DataFrame:
    """Every delivered measure cell whose text is present but not a finite number.

    Codes and text are kept exactly as delivered; a raw row loaded twice
    gives its cells twice.
    """
    raw = curation.union_area_levels(small_raw, mid_raw)
    cells = _raw_cells(raw, ["area_level", "area_id", "month", "delivery_id", "loaded_at"])
    bad = cells.where(F.col("raw_value").isNotNull() & parse_measure("raw_value").isNull())
    return bad.select("area_level", "area_id", "month", "delivery_id", "loaded_at", "column_name", "raw_value")


def delivery_column_profile(small_raw: DataFrame, mid_raw: DataFrame) -> DataFrame:
    """Per delivery and measure column: cell counts by kind and the range of readable values."""
    raw = small_raw.select("delivery_id", *model.MEASURE_COLUMNS).unionByName(
        mid_raw.select("delivery_id", *model.MEASURE_COLUMNS)
    )
    cells = _raw_cells(raw, ["delivery_id"]).withColumn("kind", readability("raw_value")).withColumn(
        "value", parse_measure("raw_value")
    )
    return cells.groupBy("delivery_id", "column_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("kind") == "null").alias("null_cells"),
        F.count_if(F.col("kind") == "unreadable").alias("unreadable_cells"),
        F.count_if(F.col("value") == 0).alias("zero_cells"),
        F.min("value").alias("min_weight"),
        F.max("value").alias("max_weight"),
    )


def delivery_completeness(deliveries: DataFrame, small_raw: DataFrame, mid_raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """One quality row per delivery: rows, distinct areas, copies, unknown and missing areas.

    Missing areas are counted as the level's lookup codes minus the known
    codes the delivery carried, so the lookup is never paired with each
    delivery.
    """
    raw = small_raw.withColumn("area_level", F.lit("lsoa")).unionByName(mid_raw.withColumn("area_level", F.lit("msoa")))
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    row_counts = copies.groupBy("delivery_id", "area_level").agg(
        F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    codes = level_codes(lookup).select(
        F.when(F.col("area_level") == model.SMALL, "lsoa").otherwise("msoa").alias("area_level"),
        F.col("area_id").alias("code"),
    )
    areas = raw.select("delivery_id", "area_level", normalise_area_code("area_id").alias("code")).distinct()
    flagged = areas.join(codes.withColumn("_known", F.lit(1)), ["area_level", "code"], "left")
    area_counts = flagged.groupBy("delivery_id", "area_level").agg(
        F.count(F.lit(1)).alias("distinct_areas"),
        F.count_if(F.col("_known").isNull()).alias("unknown_areas"),
        F.count(F.col("_known")).alias("_known_areas"),
    )
    level_sizes = codes.groupBy("area_level").agg(F.count(F.lit(1)).alias("_codes"))
    out = (
        deliveries.join(row_counts, ["delivery_id", "area_level"], "left")
        .join(area_counts, ["delivery_id", "area_level"], "left")
        .join(level_sizes, "area_level", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "delivery_id",
        "file_name",
        "area_level",
        "month",
        "delivery_seq",
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("distinct_areas", zero).alias("distinct_areas"),
        F.coalesce(F.col("raw_rows") - F.col("_distinct_rows"), zero).alias("duplicate_rows"),
        F.coalesce("unknown_areas", zero).alias("unknown_areas"),
        (F.coalesce("_codes", zero) - F.coalesce("_known_areas", zero)).alias("missing_areas"),
    )


def hierarchy_conflicts(lookup: DataFrame) -> DataFrame:
    """Codes with more than one distinct parent: small to mid, small to district, mid to district."""
    small = lookup.groupBy(F.col("lsoa11cd").alias("code")).agg(
        F.count_distinct("msoa11cd").alias("mid"), F.count_distinct("lad15cd").alias("district")
    )
    small_rows = small.unpivot(["code"], ["mid", "district"], "parent_level", "parent_count").withColumn(
        "code_level", F.lit(model.SMALL)
    )
    mid_rows = (
        lookup.groupBy(F.col("msoa11cd").alias("code"))
        .agg(F.count_distinct("lad15cd").alias("parent_count"))
        .withColumn("code_level", F.lit(model.MID))
        .withColumn("parent_level", F.lit("district"))
    )
    both = small_rows.unionByName(mid_rows)
    return both.where(F.col("parent_count") > 1).select(
        "code_level", "code", "parent_level", F.col("parent_count").cast("long")
    )


def _presence(current: DataFrame) -> DataFrame:
    return current.groupBy("area_level", "area_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
    )


def unknown_areas(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Areas with current rows but no lookup entry at their level, with when they appear."""
    return _presence(current).join(level_codes(lookup), ["area_level", "area_id"], "left_anti")


def silent_areas(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lookup codes that never have a current row at their level."""
    seen = current.select("area_level", "area_id").distinct()
    return level_codes(lookup).join(seen, ["area_level", "area_id"], "left_anti")


def area_lifecycle(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """First and last month, months present, gaps and lookup membership per area."""
    presence = _presence(current)
    known = level_codes(lookup).withColumn("_in", F.lit(True))
    span = (F.months_between("last_month", "first_month").cast("int") + 1).cast("int")
    return presence.join(known, ["area_level", "area_id"], "left").select(
        "area_level",
        "area_id",
        "first_month",
        "last_month",
        F.col("months_present").cast("int").alias("months_present"),
        (span - F.col("months_present")).cast("int").alias("missing_months"),
        F.coalesce("_in", F.lit(False)).alias("in_lookup"),
    )


def missing_area_months(current: DataFrame) -> DataFrame:
    """Months without a current row strictly between an area's first and last report.

    Each gap is found from the next reported month (``lead``) and
    expanded into its months, so only missing months are generated.
    """
    w = Window.partitionBy("area_level", "area_id").orderBy("month")
    present = current.select("area_level", "area_id", "month").withColumn("_next", F.lead("month").over(w))
    gaps = present.where(F.col("_next") > F.add_months("month", 1))
    months = F.sequence(F.add_months("month", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))
    return gaps.select("area_level", "area_id", F.explode(months).alias("month"))


def district_name_mismatches(lookup: DataFrame, districts: DataFrame) -> DataFrame:
    """Lookup (code, name) pairs whose name is not exactly the district dimension's, and why."""
    pairs = lookup.groupBy("lad15cd", "lad15nm").agg(F.count(F.lit(1)).alias("lookup_rows"))
    ref = districts.select(F.col("lad15cd"), F.col("lad15nm").alias("reference_name"), F.lit(True).alias("_known"))
    j = pairs.join(ref, "lad15cd", "left")
    name, refname = F.col("lad15nm"), F.col("reference_name")
    known = F.col("_known").isNotNull()
    issue = (
        F.when(~known, F.lit("unknown code"))
        .when(name.isNull(), F.lit("missing"))
        .when(strip_edges(name) == strip_edges(refname), F.lit("white space"))
        .when(F.lower(strip_edges(name)) == F.lower(strip_edges(refname)), F.lit("case"))
        .otherwise(F.lit("other"))
    )
    return j.where(~known | ~name.eqNullSafe(refname)).select(
        F.col("lad15cd").alias("district_code"),
        name.alias("lookup_name"),
        refname,
        issue.alias("issue"),
        "lookup_rows",
    )


def restatement_changes(small_raw: DataFrame, mid_raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Old and new weight of every category a restatement changed.

    A restated row comes from a delivery with ``delivery_seq`` 2; its
    predecessor is the row of the same level, area and month loaded last
    before it.  Only keys that have a restated row are windowed.
    """
    keys = ["area_level", "area_id", "month"]
    raw = curation.normalised_rows(curation.union_area_levels(small_raw, mid_raw))
    raw = raw.join(deliveries.select("delivery_id", "delivery_seq"), "delivery_id", "left")
    restated_keys = raw.where(F.col("delivery_seq") == 2).select(*keys).distinct()
    cols = [*keys, "loaded_at", "delivery_id", "delivery_seq", *model.MEASURE_COLUMNS]
    # Parse only the rows of keys that were restated, then collapse copies.
    candidates = curation.parse_measures(raw.join(restated_keys, keys, "left_semi")).select(*cols).distinct()
    before = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_micros("loaded_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prev = F.max(F.struct("loaded_at", "delivery_id", *model.MEASURE_COLUMNS)).over(before)
    restated = candidates.withColumn("_prev", prev).where((F.col("delivery_seq") == 2) & F.col("_prev").isNotNull())
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("category"),
                F.col(f"_prev.{model.measure_column(c)}").alias("old_weight"),
                F.col(model.measure_column(c)).alias("new_weight"),
            )
            for c in model.CATEGORIES
        ]
    )
    exploded = restated.select(
        *keys,
        F.col("_prev.delivery_id").alias("old_delivery_id"),
        F.col("delivery_id").alias("new_delivery_id"),
        F.explode(pairs).alias("_c"),
    )
    changed = exploded.where(~F.col("_c.old_weight").eqNullSafe(F.col("_c.new_weight")))
    return changed.select(
        *keys,
        F.col("_c.category").alias("category"),
        "old_delivery_id",
        "new_delivery_id",
        F.col("_c.old_weight").alias("old_weight"),
        F.col("_c.new_weight").alias("new_weight"),
        (F.col("_c.new_weight") - F.col("_c.old_weight")).alias("delta"),
    )


# -- jobs over a folder of tables -------------------------------------------------


def _write_side_table(spark: SparkSession, df: DataFrame, name: str, out_path: str | None) -> DataFrame:
    path = out_path or new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def quarantine_measure_text_job(spark, directory, out_path=None):
    """List unreadable measure cells and write them to a side table."""
    df = quarantine_measure_text(tables.read_small(spark, directory), tables.read_mid(spark, directory))
    return _write_side_table(spark, df, "quarantine_measure_text", out_path)


def delivery_column_profile_job(spark, directory, out_path=None):
    """Profile every measure column of every delivery and write the profile table."""
    df = delivery_column_profile(tables.read_small(spark, directory), tables.read_mid(spark, directory))
    return _write_side_table(spark, df, "delivery_column_profile", out_path)


def delivery_completeness_job(spark, directory, out_path=None):
    """Check every delivery and write one quality row per delivery."""
    df = delivery_completeness(
        tables.read_deliveries(spark, directory),
        tables.read_small(spark, directory),
        tables.read_mid(spark, directory),
        tables.read_area_lookup(spark, directory),
    )
    return _write_side_table(spark, df, "delivery_completeness", out_path)


def hierarchy_conflicts_job(spark, directory):
    return hierarchy_conflicts(tables.read_area_lookup(spark, directory))


def unknown_areas_job(spark, directory):
    return unknown_areas(curation.read_current(spark, directory), tables.read_area_lookup(spark, directory))


def silent_areas_job(spark, directory):
    return silent_areas(curation.read_current(spark, directory), tables.read_area_lookup(spark, directory))


def area_lifecycle_job(spark, directory):
    return area_lifecycle(curation.read_current(spark, directory), tables.read_area_lookup(spark, directory))


def missing_area_months_job(spark, directory):
    return missing_area_months(curation.read_current(spark, directory))


def district_name_mismatches_job(spark, directory):
    return district_name_mismatches(tables.read_area_lookup(spark, directory), tables.read_districts(spark, directory))


def restatement_changes_job(spark, directory):
    return restatement_changes(
        tables.read_small(spark, directory), tables.read_mid(spark, directory), tables.read_deliveries(spark, directory)
    )


# -- reference SQL (DuckDB) -------------------------------------------------------

_CTES = curation.CURRENT_ROWS_CTES
_TRIM = curation.sql_trim
_RAW_TAGGED = "(SELECT 'small' AS area_level, * FROM grocery_small UNION ALL BY NAME SELECT 'mid' AS area_level, * FROM grocery_mid)"
_MEASURE_LIST = ", ".join(model.MEASURE_COLUMNS)
_CODES = """
codes AS (
    SELECT DISTINCT 'small' AS area_level, lsoa11cd AS area_id FROM area_lookup
    UNION SELECT DISTINCT 'mid' AS area_level, msoa11cd AS area_id FROM area_lookup
)"""

QUARANTINE_MEASURE_TEXT_SQL = f"""
SELECT area_level, area_id, month, delivery_id, timezone('UTC', loaded_at) AS loaded_at, column_name, raw_value
FROM (UNPIVOT {_RAW_TAGGED} ON {_MEASURE_LIST} INTO NAME column_name VALUE raw_value)
WHERE raw_value IS NOT NULL AND ({curation.sql_parse('raw_value')}) IS NULL
"""

DELIVERY_COLUMN_PROFILE_SQL = f"""
WITH raw AS (
    SELECT delivery_id, {_MEASURE_LIST} FROM grocery_small
    UNION ALL SELECT delivery_id, {_MEASURE_LIST} FROM grocery_mid
),
unpivoted AS (SELECT * FROM raw UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({_MEASURE_LIST}))),
cells AS (SELECT delivery_id, column_name, raw_value, {curation.sql_parse('raw_value')} AS value FROM unpivoted)
SELECT delivery_id, column_name, count(*) AS raw_rows,
       count(*) FILTER (WHERE raw_value IS NULL) AS null_cells,
       count(*) FILTER (WHERE raw_value IS NOT NULL AND value IS NULL) AS unreadable_cells,
       count(*) FILTER (WHERE value = 0) AS zero_cells,
       min(value) AS min_weight, max(value) AS max_weight
FROM cells GROUP BY delivery_id, column_name
"""

DELIVERY_COMPLETENESS_SQL = f"""
WITH raw AS (
    SELECT 'lsoa' AS area_level, * FROM grocery_small UNION ALL BY NAME SELECT 'msoa' AS area_level, * FROM grocery_mid
),
codes AS (
    SELECT DISTINCT 'lsoa' AS area_level, lsoa11cd AS code FROM area_lookup
    UNION SELECT DISTINCT 'msoa' AS area_level, msoa11cd AS code FROM area_lookup
),
row_counts AS (
    SELECT delivery_id, area_level, count(*) AS raw_rows FROM raw GROUP BY delivery_id, area_level
),
distinct_rows AS (
    SELECT delivery_id, area_level, count(*) AS n FROM (SELECT DISTINCT * FROM raw) GROUP BY delivery_id, area_level
),
areas AS (
    SELECT DISTINCT delivery_id, area_level, upper({_TRIM('area_id')}) AS code FROM raw
),
area_counts AS (
    SELECT a.delivery_id, a.area_level, count(*) AS distinct_areas,
           count(*) FILTER (WHERE c.code IS NULL) AS unknown_areas,
           count(c.code) AS known_areas
    FROM areas a LEFT JOIN codes c ON c.area_level = a.area_level AND c.code = a.code
    GROUP BY a.delivery_id, a.area_level
),
level_sizes AS (SELECT area_level, count(*) AS n_codes FROM codes GROUP BY area_level)
SELECT d.delivery_id, d.file_name, d.area_level, d.month, d.delivery_seq,
       coalesce(r.raw_rows, 0) AS raw_rows, coalesce(a.distinct_areas, 0) AS distinct_areas,
       coalesce(r.raw_rows - x.n, 0) AS duplicate_rows, coalesce(a.unknown_areas, 0) AS unknown_areas,
       coalesce(s.n_codes, 0) - coalesce(a.known_areas, 0) AS missing_areas
FROM deliveries d
LEFT JOIN row_counts r ON r.delivery_id = d.delivery_id AND r.area_level = d.area_level
LEFT JOIN distinct_rows x ON x.delivery_id = d.delivery_id AND x.area_level = d.area_level
LEFT JOIN area_counts a ON a.delivery_id = d.delivery_id AND a.area_level = d.area_level
LEFT JOIN level_sizes s ON s.area_level = d.area_level
"""

HIERARCHY_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT 'small' AS code_level, lsoa11cd AS code, 'mid' AS parent_level, count(DISTINCT msoa11cd) AS parent_count
    FROM area_lookup GROUP BY lsoa11cd
    UNION ALL
    SELECT 'small', lsoa11cd, 'district', count(DISTINCT lad15cd) FROM area_lookup GROUP BY lsoa11cd
    UNION ALL
    SELECT 'mid', msoa11cd, 'district', count(DISTINCT lad15cd) FROM area_lookup GROUP BY msoa11cd
) WHERE parent_count > 1
"""

UNKNOWN_AREAS_SQL = f"""
WITH {_CTES}, {_CODES}
SELECT area_level, area_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months_present
FROM current_rows c
WHERE NOT EXISTS (SELECT 1 FROM codes k WHERE k.area_level = c.area_level AND k.area_id = c.area_id)
GROUP BY area_level, area_id
"""

SILENT_AREAS_SQL = f"""
WITH {_CTES}, {_CODES}
SELECT area_level, area_id FROM codes k
WHERE NOT EXISTS (SELECT 1 FROM current_rows c WHERE c.area_level = k.area_level AND c.area_id = k.area_id)
"""

AREA_LIFECYCLE_SQL = f"""
WITH {_CTES}, {_CODES},
presence AS (
    SELECT area_level, area_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months_present
    FROM current_rows GROUP BY area_level, area_id
)
SELECT p.area_level, p.area_id, first_month, last_month, CAST(months_present AS INTEGER) AS months_present,
       CAST(date_diff('month', first_month, last_month) + 1 - months_present AS INTEGER) AS missing_months,
       k.area_id IS NOT NULL AS in_lookup
FROM presence p LEFT JOIN codes k ON k.area_level = p.area_level AND k.area_id = p.area_id
"""

MISSING_AREA_MONTHS_SQL = f"""
WITH {_CTES},
spans AS (SELECT area_level, area_id, min(month) AS first_month, max(month) AS last_month FROM current_rows GROUP BY 1, 2),
calendar AS (
    SELECT area_level, area_id, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans
)
SELECT c.area_level, c.area_id, c.month FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM current_rows r WHERE r.area_level = c.area_level AND r.area_id = c.area_id
                  AND r.month = c.month)
"""

DISTRICT_NAME_MISMATCHES_SQL = f"""
WITH pairs AS (SELECT lad15cd, lad15nm, count(*) AS lookup_rows FROM area_lookup GROUP BY lad15cd, lad15nm)
SELECT p.lad15cd AS district_code, p.lad15nm AS lookup_name, d.lad15nm AS reference_name,
       CASE WHEN d.lad15cd IS NULL THEN 'unknown code'
            WHEN p.lad15nm IS NULL THEN 'missing'
            WHEN {_TRIM('p.lad15nm')} = {_TRIM('d.lad15nm')} THEN 'white space'
            WHEN lower({_TRIM('p.lad15nm')}) = lower({_TRIM('d.lad15nm')}) THEN 'case'
            ELSE 'other' END AS issue,
       p.lookup_rows
FROM pairs p LEFT JOIN districts d ON d.lad15cd = p.lad15cd
WHERE d.lad15cd IS NULL OR p.lad15nm IS DISTINCT FROM d.lad15nm
"""

_PARSED_RAW = ", ".join(f"{curation.sql_parse(c)} AS {c}" for c in model.MEASURE_COLUMNS)
_OLD_NEW = ", ".join(
    f"{{'category': '{c}', 'old_weight': p.{model.measure_column(c)}, 'new_weight': n.{model.measure_column(c)}}}"
    for c in model.CATEGORIES
)

RESTATEMENT_CHANGES_SQL = f"""
WITH raw AS (
    SELECT DISTINCT r.area_level, upper({_TRIM('r.area_id')}) AS area_id, r.month, r.loaded_at, r.delivery_id,
           d.delivery_seq, {_PARSED_RAW}
    FROM {_RAW_TAGGED} r LEFT JOIN deliveries d ON d.delivery_id = r.delivery_id
),
restated AS (SELECT * FROM raw WHERE delivery_seq = 2),
pred AS (
    SELECT n.area_level, n.area_id, n.month, n.delivery_id AS new_id, n.loaded_at AS new_at,
           arg_max(p.delivery_id, p.loaded_at) AS old_id, max(p.loaded_at) AS old_at
    FROM restated n JOIN raw p ON p.area_level = n.area_level AND p.area_id = n.area_id AND p.month = n.month
                               AND p.loaded_at < n.loaded_at
    GROUP BY n.area_level, n.area_id, n.month, n.delivery_id, n.loaded_at
),
pairs AS (
    SELECT x.area_level, x.area_id, x.month, x.old_id AS old_delivery_id, x.new_id AS new_delivery_id,
           unnest([{_OLD_NEW}]) AS c
    FROM pred x
    JOIN restated n ON n.area_level = x.area_level AND n.area_id = x.area_id AND n.month = x.month
                   AND n.delivery_id = x.new_id AND n.loaded_at = x.new_at
    JOIN raw p ON p.area_level = x.area_level AND p.area_id = x.area_id AND p.month = x.month
              AND p.delivery_id = x.old_id AND p.loaded_at = x.old_at
)
SELECT area_level, area_id, month, c.category AS category, old_delivery_id, new_delivery_id,
       c.old_weight AS old_weight, c.new_weight AS new_weight, c.new_weight - c.old_weight AS delta
FROM pairs WHERE c.old_weight IS DISTINCT FROM c.new_weight
"""
