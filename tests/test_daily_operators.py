from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from cabstand.operators import numbering
from cabstand.operators.extracts import trip_extract
from cabstand.operators.items import vendor_items, zone_items
from cabstand.operators.trips import assign_new_trip_ids
from cabstand.operators.vendors import vendor_daily_mean
from cabstand.operators.zones import zone_daily_activity
from cabstand.plans import daily, sql
from cabstand.schemas import TRIPS
from cabstand.session import create_small_dataframe
from cabstand.sources.tables import load_table
from tests import odd_tables
from tests.builders import feb, jan, make_trip
from tests.comparison import assert_same_rows, run_sql


def test_mean_ignores_null_amounts_and_includes_refunds(spark):
    rows = [
        *(make_trip(total_amount=amount) for amount in (10, None, -4)),
        make_trip(vendorid=2, total_amount=None),
        make_trip(vendorid=None),
    ]
    means_df = vendor_daily_mean(create_small_dataframe(spark, rows, TRIPS))
    assert_same_rows(means_df, [(jan(1), 1, 1, 1, 3.0), (jan(1), 2, 1, 1, None)])


def test_out_of_month_trips_use_source_month_unless_strict_date(spark):
    rows = [
        make_trip("2018-11-27 09:00:00", source_month=jan(1)),
        make_trip("2019-01-31 09:00:00", source_month=feb(1)),
    ]
    trips_df = create_small_dataframe(spark, rows, TRIPS)
    for aggregate in (vendor_daily_mean, zone_daily_activity, trip_extract):
        assert_same_rows(aggregate(trips_df).select("service_date"), [(jan(27),)])
        strict_df = aggregate(trips_df, strict_date=True).select("service_date")
        assert_same_rows(strict_df, [(date(2018, 11, 27),), (jan(31),)])


def test_zone_activity_requires_intra_zone_trip_unless_all_zones(spark):
    routes = [(1, 1), (1, 2), (2, 1), (1, None), (None, None)]
    trips_df = create_small_dataframe(
        spark,
        [
            make_trip(pulocationid=pickup, dolocationid=dropoff)
            for pickup, dropoff in routes
        ],
        TRIPS,
    )
    assert_same_rows(
        zone_daily_activity(trips_df).select("locationid", "count"), [(1, 4)]
    )
    assert_same_rows(
        zone_daily_activity(trips_df, all_zones=True).select("locationid", "count"),
        [(1, 4), (2, 2)],
    )


def test_extract_aggregates_across_vendors_and_optionally_keeps_null_keys(spark):
    trips_df = create_small_dataframe(
        spark,
        [
            make_trip(),
            make_trip(vendorid=2),
            make_trip(congestion_surcharge=None),
            make_trip(None),
        ],
        TRIPS,
    )
    assert_same_rows(trip_extract(trips_df).select("counts"), [(2,)])
    assert_same_rows(
        trip_extract(trips_df, keep_null_keys=True).select("counts"), [(2,), (1,), (1,)]
    )


def test_item_ids_are_sums_and_may_collide(spark):
    rows = [
        make_trip(),
        make_trip(vendorid=4, pulocationid=11, dolocationid=11),
        make_trip("2019-01-02 08:00:00"),
    ]
    trips_df = create_small_dataframe(spark, rows, TRIPS)
    assert sorted(
        row.id for row in zone_items(zone_daily_activity(trips_df)).collect()
    ) == ["101", "102", "102"]
    assert sorted(
        row.id for row in vendor_items(vendor_daily_mean(trips_df)).collect()
    ) == ["1101", "1102", "4102"]


@pytest.mark.parametrize("window_rows", [numbering.MAX_WINDOW_ROWS, 2])
def test_trip_ids_are_stable_across_reordering_and_later_batches(
    spark, monkeypatch, window_rows
):
    first_result = assign_new_trip_ids(
        create_small_dataframe(spark, odd_tables.TRIPS, TRIPS)
    ).collect()
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", window_rows)
    later_batch = [
        make_trip(landed_at=datetime(2020, 1, 1)),
        *reversed(odd_tables.TRIPS),
    ]
    second_result = assign_new_trip_ids(
        create_small_dataframe(spark, later_batch, TRIPS).repartition(5)
    ).collect()
    assert set(first_result) < set(second_result)
    assert len({row.trip_id for row in second_result}) == len(later_batch)


def test_trips_with_nulls_in_different_columns_are_not_duplicates(spark):
    rows = [
        make_trip(pulocationid=1, dolocationid=None),
        make_trip(pulocationid=None, dolocationid=1),
    ]
    assert [
        row.occurrence
        for row in assign_new_trip_ids(
            create_small_dataframe(spark, rows, TRIPS)
        ).collect()
    ] == [1, 1]


def test_keyed_table_preserves_all_trips_and_numbers_duplicates_in_arrival_order(
    spark, odd_tables
):
    stored_df = daily.trip_table_load(spark, odd_tables)
    assert_same_rows(
        stored_df.select(TRIPS.names), load_table(spark, odd_tables, "trips")
    )
    occurrence_counts = Counter()
    for row in stored_df.orderBy("landed_at", "occurrence").collect():
        trip_key = tuple(row[name] for name in TRIPS.names if name != "landed_at")
        occurrence_counts[trip_key] += 1
        assert row.occurrence == occurrence_counts[trip_key]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_extract_size_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"SELECT service_date, count(*), sum(counts) FROM ({daily.TRIP_EXTRACT_SQL}) GROUP BY 1 ORDER BY 1"
    exact_counts = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    estimates = sorted(daily.approx_extract_size(spark, data_dir).collect())
    for estimate, (day, row_count, trip_count) in zip(
        estimates, exact_counts, strict=True
    ):
        assert (estimate.service_date, estimate.trip_count) == (day, trip_count)
        assert 1 <= estimate.extract_rows <= trip_count
        assert abs(estimate.extract_rows - row_count) <= max(2, 0.05 * row_count)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_duration_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT pulocationid, list(seconds) AS seconds FROM (SELECT *, {sql.TRIP_SECONDS} AS seconds FROM trips)
        WHERE seconds IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1 ORDER BY 1"""
    zones = sorted(daily.approx_zone_duration_quantiles(spark, data_dir).collect())
    for zone, exact in zip(zones, run_sql(data_dir, query).to_pylist(), strict=True):
        seconds = np.array(exact["seconds"])
        assert (zone.pulocationid, zone.trip_count) == (
            exact["pulocationid"],
            len(seconds),
        )
        for value, quantile in ((zone.p50, 0.5), (zone.p90, 0.9), (zone.p99, 0.99)):
            assert (seconds < value).sum() <= (quantile + 0.002) * len(seconds) + 1
            assert (seconds > value).sum() <= (1.002 - quantile) * len(seconds) + 1
