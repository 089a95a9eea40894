"""Aggregate daily traffic by zone. Dropoffs count towards the trip's service date, even after midnight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.dates import day_and_month
from cabstand.operators.trips import filter_trips_by_date
from cabstand.schemas import ZONE_ACTIVITY


def compute_zone_daily_flows(trips: DataFrame, strict_date: bool = False) -> DataFrame:
    """Compute ``pickups``, ``dropoffs``, ``same_zone`` trips and ``trip_count`` per zone and date."""
    return _count_pickups_and_dropoffs(trips, F.lit(1), strict_date).filter(
        F.isnotnull("locationid")
    )


def zone_daily_activity(
    trips: DataFrame, all_zones: bool = False, strict_date: bool = False
) -> DataFrame:
    """Count the trips that start or end in each zone on each date. Supports streaming input.

    The published metric only includes zones with at least one same-zone trip on that date.
    Set ``all_zones`` to include the others.
    """
    return _to_zone_activity(compute_zone_daily_flows(trips, strict_date), all_zones)


def zone_activity_of_counted(counted: DataFrame) -> DataFrame:
    """Compute :func:`zone_daily_activity` from pre-aggregated rows, weighted by ``copies``."""
    return _to_zone_activity(
        _count_pickups_and_dropoffs(counted, F.col("copies")), all_zones=False
    )


def get_busiest_zones(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` zones by trip count for each date, with their ``share`` of that date's trips."""
    rank_window = Window.partitionBy("service_date").orderBy(
        F.isnull("locationid"), F.desc("trip_count"), "locationid"
    )
    # Every trip has exactly one pickup, possibly in the null zone, so pickups sum to the daily trip count.
    total_trips = F.sum("pickups").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        _count_pickups_and_dropoffs(trips, F.lit(1))
        .select(
            "service_date",
            F.row_number().over(rank_window).alias("place"),
            "locationid",
            "trip_count",
            (F.col("trip_count") / total_trips).alias("share"),
        )
        .filter((F.col("place") <= top_n) & F.isnotnull("locationid"))
    )


def _to_zone_activity(flows: DataFrame, all_zones: bool) -> DataFrame:
    filtered_df = flows if all_zones else flows.filter(F.col("same_zone") > 0)
    return filtered_df.withColumns(
        {**day_and_month(), "count": F.col("trip_count")}
    ).select(ZONE_ACTIVITY.names)


def _count_pickups_and_dropoffs(
    trips: DataFrame, weight: Column, strict_date: bool = False
) -> DataFrame:
    """Count pickups and dropoffs in one scan and one shuffle. Unknown zones are grouped under null."""
    endpoints_df = filter_trips_by_date(trips, strict_date=strict_date).select(
        "service_date",
        weight.alias("weight"),
        (F.col("pulocationid") == F.col("dolocationid")).alias("stays"),
        F.posexplode(F.array("pulocationid", "dolocationid")).alias(
            "end", "locationid"
        ),
    )
    is_pickup = F.col("end") == 0

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    return (
        endpoints_df.groupBy("service_date", "locationid")
        .agg(
            weighted_count_if(is_pickup).alias("pickups"),
            weighted_count_if(~is_pickup).alias("dropoffs"),
            weighted_count_if(is_pickup & F.col("stays")).alias("same_zone"),
        )
        .withColumn(
            "trip_count", F.col("pickups") + F.col("dropoffs") - F.col("same_zone")
        )
    )
