"""Conversion of daily results to key-value store items.

An item's ``id`` is a sum that downstream consumers depend on, but it is not unique: the second zone of
1 January and the first zone of 2 January are both ``102``. Stores are therefore keyed by date and vendor
or zone, with the id as a non-key attribute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.schemas import VENDOR_ITEMS, ZONE_ITEMS

# Weights in the id formula: position + 100 * month + day, plus 1000 * vendor for a vendor item.
ID_MONTH_WEIGHT = 100
ID_VENDOR_WEIGHT = 1000


def vendor_items(vendor_means: DataFrame) -> DataFrame:
    """Convert daily vendor means to store items. Each date in the input must include all of its vendors."""
    item_id = _rank_with_date_offset("vendorid") + ID_VENDOR_WEIGHT * F.col(
        "vendorid"
    ).cast("long")
    return _cast_to_schema(vendor_means.withColumn("id", item_id), VENDOR_ITEMS)


def zone_items(zone_activity: DataFrame) -> DataFrame:
    """Convert daily zone activity to store items. Each date in the input must include all of its zones."""
    renamed_df = zone_activity.withColumnRenamed("locationid", "location")
    return _cast_to_schema(
        renamed_df.withColumn("id", _rank_with_date_offset("location")), ZONE_ITEMS
    )


def find_id_collisions(items: DataFrame) -> DataFrame:
    """Return ids shared by multiple zone items, with the item that a store keyed only by id would retain."""
    return (
        items.groupBy("id")
        .agg(
            F.count("*").alias("item_count"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("kept_date"),
            F.max_by("location", "service_date").alias("kept_location"),
        )
        .filter(F.col("item_count") > 1)
    )


def reconcile_zone_items(
    zone_activity: DataFrame, stored_items: DataFrame
) -> DataFrame:
    """Compare stored zone items with trip counts and report each mismatch as ``missing``, ``stale`` or ``orphan``."""
    expected_df = zone_activity.select(
        "service_date",
        F.col("locationid").alias("location"),
        F.col("count").alias("expected_count"),
    )
    stored_df = stored_items.select(
        "service_date", "location", F.col("count").alias("stored_count")
    )
    mismatch_type = (
        F.when(F.isnull("stored_count"), "missing")
        .when(F.isnull("expected_count"), "orphan")
        .when(F.col("expected_count") != F.col("stored_count"), "stale")
    )
    return (
        expected_df.join(stored_df, ["service_date", "location"], "full")
        .select(
            "service_date",
            "location",
            mismatch_type.alias("finding"),
            "expected_count",
            "stored_count",
        )
        .filter(F.isnotnull("finding"))
    )


def _rank_with_date_offset(order_column: str) -> Column:
    # Each window partition holds one aggregated row per vendor or zone, not individual trips.
    position = (
        F.row_number().over(Window.partitionBy("service_date").orderBy(order_column))
        - 1
    )
    return position + ID_MONTH_WEIGHT * F.col("month") + F.col("day")


def _cast_to_schema(items: DataFrame, schema: StructType) -> DataFrame:
    return items.select(*(F.col(field.name).cast(field.dataType) for field in schema))
