import json
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from cabstand.date_range import DateRange
from cabstand.jobs import daily, ingest, items
from cabstand.operators.vendors import vendor_daily_mean
from cabstand.schemas import INGESTED_TRIPS, LONG, TRIPS, build_schema
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.item_export import FolderWriter, export_items, read_exported_items
from cabstand.sinks.keyed_store import vendor_store
from cabstand.storage import Storage
from tests.builders import data_files, feb, jan, stopped_at, make_trip, write_table
from tests.comparison import assert_same_rows

THREE_DAY_TRIPS = [
    make_trip(),
    make_trip("2019-01-02 08:00:00"),
    make_trip("2019-02-01 08:00:00"),
]


@pytest.fixture
def deliver(tmp_path):
    """Return a function that overwrites the trip table and returns its path."""
    return lambda rows: write_table(tmp_path / "trips.parquet", rows, TRIPS)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def get_partition_files(output: str, day: str) -> dict:
    return {
        name: mtime for name, mtime in data_files(output).items() if f"={day}/" in name
    }


def test_daily_rerun_overwrites_only_its_own_partitions(spark, deliver, output):
    daily.backfill(spark, deliver(THREE_DAY_TRIPS), output)
    second_day_files = get_partition_files(output, "2019-01-02")
    metrics_df = daily.run_daily(
        spark, deliver([make_trip(vendorid=2, dolocationid=None)]), output, jan(2)
    )
    assert_same_rows(
        metrics_df, [(jan(1), "vendor_mean", 2, 10.0), (jan(1), "extract", 0, 0.0)]
    )
    assert (
        len(second_day_files) == 3
        and get_partition_files(output, "2019-01-02") == second_day_files
    )


def test_writes_csv_with_header_sorted_by_key(spark, tmp_path, deliver, output):
    daily.run_daily(
        spark,
        deliver([make_trip(vendorid=10), make_trip(vendorid=2, total_amount=1.5)]),
        output,
        jan(2),
    )
    (path,) = (tmp_path / "out" / "vendor_means" / "service_date=2019-01-01").glob(
        "*.csv"
    )
    assert path.read_text().splitlines() == [
        "vendorid,day,month,total_amount",
        "2,1,1,1.5",
        "10,1,1,10.0",
    ]


def test_backfill_matches_daily_runs_and_clears_stale_partitions(
    spark, tmp_path, deliver, output
):
    daily.backfill(
        spark,
        deliver([make_trip("2019-01-07 08:00:00"), make_trip("2019-03-01 08:00:00")]),
        output,
    )
    trips_path = deliver(THREE_DAY_TRIPS)
    daily.backfill(spark, trips_path, output)
    for logical_date in (feb(2), jan(2), jan(3)):
        daily.run_daily(spark, trips_path, str(tmp_path / "by_day"), logical_date)
    backfill_tables, daily_tables = (
        vars(daily.DailyResults.at(spark, path))
        for path in (output, str(tmp_path / "by_day"))
    )
    for name in backfill_tables:
        assert_same_rows(backfill_tables[name].read(), daily_tables[name].read())


def test_counting_options_apply_to_all_three_outputs(spark, deliver, output):
    out_of_month_trip = make_trip(
        source_month=feb(1), dolocationid=11, congestion_surcharge=None
    )
    trips_path = deliver([out_of_month_trip, make_trip("2019-01-02 08:00:00")])
    assert_same_rows(
        daily.run_daily(spark, trips_path, output, jan(2)).drop("service_date"),
        [("extract", 0, 0.0)],
    )
    options = daily.CountingOptions(
        strict_date=True, all_zones=True, keep_null_keys=True
    )
    expected = [
        ("vendor_mean", 1, 10.0),
        ("zone_activity", 10, 1.0),
        ("zone_activity", 11, 1.0),
        ("extract", 0, 1.0),
    ]
    assert_same_rows(
        daily.run_daily(spark, trips_path, output, jan(2), options).drop(
            "service_date"
        ),
        expected,
    )
    counts_df = daily.backfill(spark, trips_path, output, rules=options).filter(
        "vendor_rows > 0"
    )
    assert_same_rows(counts_df, [(jan(1), 1, 2, 2, 1, 1), (jan(2), 1, 1, 1, 1, 1)])


def test_resumed_backfill_skips_completed_steps(spark, deliver, output):
    run_backfill = partial(
        daily.backfill,
        spark,
        deliver(THREE_DAY_TRIPS),
        output,
        run_id="history",
        months_per_step=1,
    )
    with stopped_at(DatedTable, "replace", after_calls=4):
        run_backfill()
    january_files = get_partition_files(output, "2019-01-01")
    counts_df = run_backfill()
    assert (
        counts_df.count() == 59
        and get_partition_files(output, "2019-01-01") == january_files
    )
    assert_same_rows(
        counts_df.filter("vendor_rows > 0"),
        [(day, 1, 1, 1, 1, 1) for day in (jan(1), jan(2), feb(1))],
    )


def test_late_trip_refresh_matches_full_recompute_and_skips_on_time_partitions(
    spark, deliver, output
):
    late_arrival = datetime(2019, 1, 3)
    rows = [
        *THREE_DAY_TRIPS,
        make_trip(vendorid=4),
        make_trip(total_amount=20, landed_at=late_arrival),
        make_trip(vendorid=2, landed_at=late_arrival),
    ]
    trips_path = deliver(rows)
    daily.publish_on_time_means(spark, trips_path, output)
    on_time_files = get_partition_files(output, "2019-01-02")
    corrections_df = daily.refresh_late_trips(spark, trips_path, output)
    assert_same_rows(
        corrections_df, [(jan(1), 1, 1, 10.0, 15.0), (jan(1), 2, 1, None, 10.0)]
    )
    stored_df = daily.DailyResults.at(spark, output).vendor_means.read()
    assert_same_rows(stored_df, vendor_daily_mean(spark.read.parquet(trips_path)))
    assert on_time_files and get_partition_files(output, "2019-01-02") == on_time_files


def test_load_keyed_trips_is_idempotent(spark, deliver, output):
    trips_path = deliver([make_trip(), make_trip(), make_trip(None)])
    initial_rows = ingest.load_keyed_trips(spark, trips_path, output).collect()
    assert_same_rows(ingest.load_keyed_trips(spark, trips_path, output), initial_rows)
    february_path = deliver([make_trip(None, source_month=feb(1))])
    assert ingest.load_keyed_trips(spark, february_path, output).count() == 4


@pytest.mark.parametrize("landed", [datetime(2019, 1, 1), datetime(2019, 1, 20)])
def test_duplicate_in_later_batch_gets_next_occurrence_number(
    spark, deliver, output, landed
):
    original = make_trip()
    duplicate = make_trip(landed_at=landed)
    for batch in ([original], [duplicate], [original, duplicate]):
        stored_df = ingest.load_keyed_trips(spark, deliver(batch), output)
    assert_same_rows(
        stored_df.select("occurrence", "landed_at"),
        [(1, original["landed_at"]), (2, landed)],
    )
    assert stored_df.select("trip_id").distinct().count() == 2


@pytest.mark.parametrize("job", [daily.publish_on_time_means, daily.refresh_late_trips])
def test_late_arrival_detection_requires_landed_at_column(spark, tmp_path, output, job):
    with pytest.raises(ValueError, match="lacks the columns landed_at"):
        job(
            spark,
            write_table(tmp_path / "ingested.parquet", [make_trip()], INGESTED_TRIPS),
            output,
        )


def test_interrupted_catch_up_recovers_and_is_idempotent(spark, deliver, output):
    trips_path = deliver([*THREE_DAY_TRIPS, make_trip(vendorid=2)])
    with stopped_at(Storage, "move", after_calls=1):
        items.catch_up_vendor_items(spark, trips_path, output)
    committed_files = data_files(output)
    assert vendor_store(spark, output).read().count() == 3
    for _ in range(2):
        # The restart commits the files staged by the interrupted run, leaving no dates to compute.
        assert items.catch_up_vendor_items(spark, trips_path, output).isEmpty()
        assert_same_rows(
            vendor_store(spark, output).read().select("id"),
            [("1101",), ("2102",), ("1102",), ("1201",)],
        )
    assert committed_files.items() < data_files(output).items()


def test_catch_up_prunes_completed_partitions(spark, tmp_path, deliver, output):
    table_path = str(tmp_path / "by_date")
    items.catch_up_vendor_items(spark, deliver([make_trip()]), output)
    ingest.load_keyed_trips(spark, deliver(THREE_DAY_TRIPS), table_path)
    # Add a deliberately corrupt file so that any job scanning this partition fails.
    (tmp_path / "by_date" / "service_date=2019-01-01" / "broken.parquet").write_text(
        "not Parquet"
    )
    assert_same_rows(
        items.catch_up_vendor_items(spark, table_path, output).select("service_date"),
        [(jan(2),), (feb(1),)],
    )


def test_interrupted_rebuild_preserves_other_dates_in_month(spark, deliver, output):
    items.rebuild_zone_items(
        spark, deliver(THREE_DAY_TRIPS), output, DateRange(jan(1), feb(1))
    )
    rebuild = partial(
        items.rebuild_zone_items, spark, deliver([]), output, DateRange(jan(2), feb(1))
    )
    with stopped_at(Storage, "move", after_calls=1):
        rebuild()
    assert_same_rows(rebuild().select("service_date"), [(jan(1),)])


def test_export_writes_typed_batches_then_flushes_and_closes(spark, tmp_path, deliver):
    class RecordingWriter:
        def __init__(self, store):
            self.path = tmp_path / f"{store}.json"
            self.calls = []

        def put(self, batch):
            values = [item.get("total_amount", item.get("count")) for item in batch]
            self.calls.append(
                len(batch)
                if all(isinstance(value, Decimal) for value in values)
                else None
            )

        def flush(self):
            self.calls.append("flush")

        def close(self):
            self.path.write_text(json.dumps(self.calls))

    trips_path = deliver(
        [make_trip(pulocationid=zone, dolocationid=zone) for zone in range(30)]
    )
    items.export_daily_items(spark, trips_path, RecordingWriter)
    assert json.loads((tmp_path / "vendor.json").read_text()) == [1, "flush"]
    assert json.loads((tmp_path / "zone.json").read_text()) == [25, 5, "flush"]


def test_writer_error_fails_export_and_retry_writes_all_items(spark, tmp_path):
    export_dir = str(tmp_path)
    items_df = spark.range(60, numPartitions=1)

    class FailingWriter(FolderWriter):
        def put(self, batch):
            if batch[0]["id"] >= 50:
                raise ConnectionError("the store is down")
            FolderWriter.put(self, batch)

    with pytest.raises(Exception, match="the store is down"):
        export_items(items_df, lambda: FailingWriter(export_dir, buffer_items=10))
    assert read_exported_items(spark, export_dir, build_schema(id=LONG)).count() == 50
    export_items(items_df, lambda: FolderWriter(export_dir))
    assert_same_rows(
        read_exported_items(spark, export_dir, build_schema(id=LONG)), items_df
    )
