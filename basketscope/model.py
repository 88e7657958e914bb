"""Names, levels and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve product categories carried by the supplier files, in the
# supplier's column order.  Column f_<category>_weight holds the weight.
CATEGORIES = [
    "eggs",
    "fruit_veg",
    "grains",
    "dairy",
    "fish",
    "meat_red",
    "poultry",
    "sweets",
    "soft_drinks",
    "readymade",
    "beer",
    "wine",
]

# Categories analysed by the quarterly questions unless told otherwise.
DEFAULT_CATEGORIES = ["eggs", "fruit_veg", "grains"]

MEASURE_COLUMNS = [f"f_{c}_weight" for c in CATEGORIES]


def measure_column(category: str) -> str:
    return f"f_{category}_weight"


# Area levels as named in our tables, and as named in the supplier's
# delivery log and file names.
SMALL = "small"
MID = "mid"
LEVEL_TO_SUPPLIER = {SMALL: "lsoa", MID: "msoa"}
SUPPLIER_TO_LEVEL = {v: k for k, v in LEVEL_TO_SUPPLIER.items()}

# Raw monthly rows as delivered: codes and measures are text.
RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("lad15cd", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in MEASURE_COLUMNS],
        T.StructField("num_transactions", T.LongType()),
        T.StructField("num_customers", T.LongType()),
        T.StructField("area_sq_km", T.DoubleType()),
        T.StructField("representativeness", T.DoubleType()),
    ]
)

AREA_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lsoa11cd", T.StringType()),
        T.StructField("msoa11cd", T.StringType()),
        T.StructField("lsoa11nm", T.StringType()),
        T.StructField("msoa11nm", T.StringType()),
        T.StructField("lad15cd", T.StringType()),
        T.StructField("lad15nm", T.StringType()),
    ]
)

DISTRICTS_SCHEMA = T.StructType(
    [
        T.StructField("lad15cd", T.StringType()),
        T.StructField("lad15nm", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("resident_population", T.LongType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("area_level", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("delivery_seq", T.IntegerType()),
    ]
)

# Column order of the current (curated) table.
CURRENT_COLUMNS = [
    "area_level",
    "area_id",
    "month",
    "lad15cd",
    *MEASURE_COLUMNS,
    "num_transactions",
    "area_sq_km",
    "representativeness",
    "num_customers",
    "delivery_id",
    "loaded_at",
]

LONG_COLUMNS = ["area_level", "area_id", "month", "category", "weight"]
