"""Tests for reports, using small trip datasets with manually calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from cabstand.plans import daily, models, stores
from cabstand.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    feb,
    jan,
    make_saved_model,
    make_training_row,
    make_trip,
    write_table,
)
from tests.comparison import assert_same_rows

SECOND_DAY_PICKUP = "2019-01-02 08:00:00"


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table: list[dict]) -> str:
        for name in rows_by_table:
            write_table(
                tmp_path / f"{name}.parquet", rows_by_table[name], TABLE_SCHEMAS[name]
            )
        return str(tmp_path)

    return write_tables


def make_route_trip(
    pickup_zone: int | None, dropoff_zone: int | None, *pickup_time: str
) -> dict:
    return make_trip(*pickup_time, pulocationid=pickup_zone, dolocationid=dropoff_zone)


def test_busiest_zones_returns_top_ten_and_breaks_ties_by_lowest_zone_id(spark, tables):
    trips = [
        *(make_route_trip(zone, 50) for zone in range(1, 12)),
        make_route_trip(50, 50),
        make_route_trip(11, None),
        *[make_route_trip(None, None)] * 7,
    ]
    expected = [
        (1, 50, 12, 0.6),
        (2, 11, 2, 0.1),
        *((zone + 2, zone, 1, 0.05) for zone in range(1, 9)),
    ]
    assert_same_rows(
        daily.busiest_zones_daily(spark, tables(trips=trips)).drop("service_date"),
        expected,
    )


def test_out_of_month_trip_is_misdated_or_dropped_based_on_day_of_month(spark, tables):
    pickups = [
        "2019-01-28 08:00:00",
        "2019-01-29 08:00:00",
        "2008-02-03 08:00:00",
        "2019-02-03 08:00:00",
        None,
    ]
    report_df = daily.stray_trip_report(
        spark,
        tables(trips=[make_trip(pickup, source_month=feb(1)) for pickup in pickups]),
    )
    assert_same_rows(
        report_df,
        [(feb(1), jan(1), 2, 1, 1, 20), (feb(1), date(2008, 2, 1), 1, 1, 0, 10)],
    )


def test_extract_loss_report_reconciles_with_trip_count(spark, tables):
    no_surcharge = {"congestion_surcharge": None}
    trips = [
        *[make_trip()] * 3,
        make_trip(total_amount=7),
        make_trip(**no_surcharge),
        make_trip(passenger_count=None, **no_surcharge),
    ]
    assert_same_rows(
        daily.extract_loss_report(spark, tables(trips=trips)), [(jan(1), 6, 2, 1, 2, 2)]
    )


def test_mean_daily_revenue_excludes_days_with_only_null_amounts(spark, tables):
    null_amount_trip = make_trip("2019-01-03 08:00:00", total_amount=None)
    trips = [
        make_trip(total_amount=10),
        make_trip(total_amount=-4),
        make_trip(SECOND_DAY_PICKUP, total_amount=30),
        null_amount_trip,
    ]
    assert_same_rows(
        daily.vendor_mean_daily_revenue(spark, tables(trips=trips)),
        [(jan(1), 1, 36, 2, 18.0, 12.0)],
    )


def test_id_collision_keeps_latest_item(spark, tables):
    trips = [
        make_route_trip(4, 4),
        make_route_trip(9, 9),
        make_route_trip(7, 7, SECOND_DAY_PICKUP),
    ]
    assert_same_rows(
        stores.item_id_collisions(spark, tables(trips=trips)),
        [("102", 2, jan(1), jan(2), 7)],
    )


def test_audit_detects_missing_stale_and_orphaned_items(spark, tables):
    trips = [
        make_route_trip(1, 1),
        make_route_trip(2, 2),
        make_route_trip(2, 1),
        make_route_trip(3, 3),
    ]
    stored_items = [
        {"service_date": jan(1), "location": zone, "count": Decimal(1)}
        for zone in (2, 3, 4)
    ]
    audit_df = stores.zone_store_audit(
        spark, tables(trips=trips, zone_items=stored_items)
    ).drop("service_date")
    assert_same_rows(
        audit_df, [(1, "missing", 2, None), (2, "stale", 2, 1), (4, "orphan", None, 1)]
    )


def test_model_errors_use_test_split_and_group_nulls_by_imputed_value(spark, tables):
    # The split assigns IDs 7, 10 and 19 to the test set, but not ID 0.
    rows = [
        make_training_row(7, "00:09:00", pulocationid=20),
        make_training_row(10, "00:12:00", pulocationid=None),
        make_training_row(19, "00:10:10", pickup_hour=None),
        make_training_row(0, "05:00:00", pulocationid=20),
    ]
    constant_model = make_saved_model(1, w3=[0.0] * 64)
    errors_df = models.model_error_by_zone_hour(
        spark, tables(training_rows=rows, saved_models=[constant_model])
    )
    assert_same_rows(
        errors_df, [(20, 8, 2, 630.0, 600.0, 9000.0), (10, 23, 1, 610.0, 600.0, 100.0)]
    )
