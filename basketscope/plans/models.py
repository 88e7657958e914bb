"""Models over the sales: basket segments of small areas and a seasonal district forecast.

``area_segments`` clusters small areas by basket profile (each category's
share of the area's total) with Spark ML's k-means, which iterates over
the distributed feature vectors; only the k centres live on the driver.

``next_month_forecast`` predicts each district's category totals for the
months after a cut-off from the months up to it only: the district's
recent level times the category's national seasonal index.  Everything
is aggregation and joins on district-level totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope import model
from basketscope.functions.months import add_months, parse_month
from basketscope.plans import curation
from basketscope.plans.areas import category_mix_per_area
from basketscope.plans.districts import district_long
from basketscope.sources.workspace import new_work_dir


def basket_profiles(long: DataFrame) -> DataFrame:
    """One row per small area with its twelve category shares (0.0 for a category it never sold)."""
    mix = category_mix_per_area(long)
    wide = mix.groupBy("area_id").pivot("category", model.CATEGORIES).agg(F.first("share"))
    return wide.fillna(0.0, subset=model.CATEGORIES)


def area_segments(long: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Small areas grouped into ``k`` segments of similar basket profile.

    Returns area_id, segment (0 .. k-1), the distance to the segment's
    centre, and the twelve shares the clustering used.
    """
    spark = long.sparkSession
    # Fitting and assigning both read the profiles, so the sales are summed up once and written.
    path = new_work_dir(spark, "basket_profiles")
    basket_profiles(long).write.parquet(path)
    profiles = spark.read.parquet(path)
    features = VectorAssembler(inputCols=model.CATEGORIES, outputCol="_features").transform(profiles)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment")
    fitted = km.fit(features)
    centres = fitted.clusterCenters()
    centre_rows = [(i, *[float(x) for x in c]) for i, c in enumerate(centres)]
    centre_df = spark.createDataFrame(centre_rows, ["segment", *[f"_c_{c}" for c in model.CATEGORIES]])
    assigned = fitted.transform(features).select("area_id", F.col("segment").cast("int"), *model.CATEGORIES)
    # k centres: a bounded table.
    j = assigned.join(F.broadcast(centre_df), "segment")
    dist = F.sqrt(sum((F.col(c) - F.col(f"_c_{c}")) ** 2 for c in model.CATEGORIES))
    return j.select("area_id", "segment", dist.alias("distance"), *model.CATEGORIES)


def next_month_forecast(
    dlong: DataFrame, train_end: dt.date = dt.date(2023, 9, 1), horizon: int = 3, season_years: int = 2
) -> DataFrame:
    """Forecast district category totals for the ``horizon`` months after ``train_end``.

    The forecast is the district's mean monthly total over the last
    twelve training months, times the category's seasonal index for the
    target month.  The index comes from the national category totals,
    which are far less noisy than one district's: the total of the same
    month ``y`` years earlier over the mean of the twelve months ending
    ``y`` years before ``train_end``, averaged over the years whose
    twelve-month window is complete.  Only months up to ``train_end``
    feed the model.  A row is returned for each district, category and
    forecast month that has an actual total.
    """
    keys = ["district_code", "category"]
    m = F.col("month")
    # Level, season and targets all read the totals, so the sales are summed up once and written.
    path = new_work_dir(dlong.sparkSession, "district_totals")
    dlong.groupBy(*keys, "month").agg(F.sum("weight").alias("total_weight")).write.parquet(path)
    totals = dlong.sparkSession.read.parquet(path)
    train = totals.where(m <= F.lit(train_end))
    targets_start, targets_end = add_months(train_end, 1), add_months(train_end, horizon + 1)
    in_targets = (m >= F.lit(targets_start)) & (m < F.lit(targets_end))
    targets = totals.where(in_targets).select(*keys, "month")

    national = train.groupBy("category", "month").agg(F.sum("total_weight").alias("_t"))
    ratios = None
    for y in range(1, season_years + 1):
        lo, hi = add_months(train_end, -11 - 12 * y), add_months(train_end, -12 * y)
        window = (
            national.where((m >= F.lit(lo)) & (m <= F.lit(hi)))
            .groupBy("category")
            .agg(F.avg("_t").alias("_mean"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 12)
        )
        shifted = national.select("category", F.add_months("month", 12 * y).alias("month"), "_t").where(in_targets)
        r = shifted.join(window, "category").select("category", "month", F.try_divide("_t", "_mean").alias("_s"))
        ratios = r if ratios is None else ratios.unionByName(r)
    season = ratios.groupBy("category", "month").agg(F.avg("_s").alias("_season"))

    level = train.groupBy(*keys).agg(
        F.avg(F.when(m >= F.lit(add_months(train_end, -11)), F.col("total_weight"))).alias("_level"),
        F.avg("total_weight").alias("_all"),
    )
    j = targets.join(level, keys, "left").join(season, ["category", "month"], "left")
    base = F.coalesce(F.col("_level"), F.col("_all"))
    predicted = F.coalesce(base * F.coalesce(F.col("_season"), F.lit(1.0)), F.lit(0.0))
    return j.select("district_code", "category", "month", predicted.alias("predicted_weight"))


# -- jobs over a folder of tables -------------------------------------------------


def area_segments_job(spark: SparkSession, directory: str, k: int = 6):
    return area_segments(curation.read_long(spark, directory, level=model.SMALL), k)


def next_month_forecast_job(spark: SparkSession, directory: str, train_end: str = "2023-09"):
    current = curation.read_level_current(spark, directory, model.SMALL, columns=["lad15cd", *model.MEASURE_COLUMNS])
    return next_month_forecast(district_long(current), parse_month(train_end))
