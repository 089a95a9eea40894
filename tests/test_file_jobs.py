"""Tests for jobs that read CSV directories from disk. The corrupt lines are synthetic."""

from dataclasses import astuple
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabstand.date_range import DateRange
from cabstand.jobs import daily, datasets, extracts, ingest, items, scheduled
from cabstand.operators import numbering
from cabstand.plans import files
from cabstand.schemas import FILE_LINES
from cabstand.session import temporary_settings
from cabstand.sinks import extract_files
from cabstand.sinks.quarantine import (
    RejectedInputError,
    get_quarantine_path,
    get_quarantine_table,
)
from cabstand.sources.lines import read_lines
from cabstand.storage import Storage
from tests.builders import (
    to_csv_lines,
    data_files,
    feb,
    jan,
    to_line_rows,
    stopped_at,
    make_trip,
    write_files,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import ERROR_PAGE, EXTRACT_FILES, TRIP_FILES

JANUARY = "yellow_tripdata_2019-01.csv"
FEBRUARY = "yellow_tripdata_2019-02.csv"
INITIAL_DATE_RANGE = DateRange(jan(1), jan(3))


def read_quarantined_rows(spark, output: str) -> list[tuple]:
    rows = (
        get_quarantine_table(spark, get_quarantine_path(output))
        .read()
        .select("line", "reason")
        .collect()
    )
    return sorted(map(tuple, rows))


def test_directory_input_matches_line_table_input(spark, tmp_path, odd_tables):
    input_dir = write_files(tmp_path / "in", TRIP_FILES)
    relative_path = F.substring_index("file_path", "/in/", -1)
    audit_df = ingest.audit_trip_files(spark, input_dir).withColumn(
        "file_path", relative_path
    )
    assert_same_rows(
        audit_df,
        files.trip_file_audit(spark, odd_tables).filter(
            F.col("file_path").isin(*TRIP_FILES)
        ),
    )
    ingested_df = ingest.ingest_trip_files(
        spark, input_dir, str(tmp_path / "trips")
    ).withColumn("file_path", relative_path)
    assert_same_rows(ingested_df, files.trip_csv_ingest(spark, odd_tables))


def test_multi_partition_file_has_one_header_and_repeated_header_is_rejected(
    spark, tmp_path
):
    lines = [*to_csv_lines([make_trip()] * 100), *to_csv_lines([])]
    input_dir = write_files(
        tmp_path,
        {f"a [1]/{JANUARY}": lines, f"b%20*/{JANUARY}": lines[:3], FEBRUARY: lines[:1]},
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, settings):
        assert (
            read_lines(spark, input_dir)
            .lines.select(F.spark_partition_id())
            .distinct()
            .count()
            > 3
        )
        audit_df = ingest.audit_trip_files(spark, input_dir).select(
            "status", "data_lines", "bad_lines"
        )
        assert_same_rows(audit_df, [("ok", 101, 1), ("ok", 2, 0), ("empty", 0, 0)])


def test_read_lines_does_not_modify_session_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda name, value: pytest.fail(f"{name} was set")
    )
    assert (
        read_lines(spark, write_files(tmp_path, {JANUARY: ["a,b", "1,2"]}))
        .parts.first()
        .header
        == "a,b"
    )


def test_zero_byte_file_is_audited_quarantined_and_clears_previous_rows(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in", {JANUARY: to_csv_lines([make_trip(), make_trip()])}
    )
    table_path = str(tmp_path / "trips")
    assert (
        ingest.ingest_trip_files(spark, input_dir, table_path, strict=True).count() == 2
    )
    write_files(tmp_path / "in", {JANUARY: []})
    assert_same_rows(
        ingest.audit_trip_files(spark, input_dir).select("status", "data_lines"),
        [("unreadable", 0)],
    )
    with pytest.raises(RejectedInputError, match="unreadable_file"):
        ingest.ingest_trip_files(spark, input_dir, table_path, strict=True)
    assert ingest.ingest_trip_files(spark, input_dir, table_path).isEmpty()
    assert read_quarantined_rows(spark, table_path) == [(None, "unreadable_file")]


def test_reingesting_file_replaces_its_ingested_and_quarantined_rows(
    spark, tmp_path, caplog
):
    table_path = str(tmp_path / "trips")
    initial_files = {
        f"a/{JANUARY}": [*to_csv_lines([make_trip(), make_trip(None)]), "cut"],
        f"b/{JANUARY}": to_csv_lines([make_trip()]),
    }
    ingest.ingest_trip_files(
        spark, write_files(tmp_path / "in", initial_files), table_path
    )
    assert (
        read_quarantined_rows(spark, table_path) == [("cut", "field_count")]
        and "1 lines were turned away" in caplog.text
    )

    corrected_dir = write_files(
        tmp_path / "in" / "a",
        {JANUARY: to_csv_lines([make_trip("2019-01-05 08:00:00")])},
    )
    ingested_df = ingest.ingest_trip_files(spark, corrected_dir, table_path)
    assert_same_rows(ingested_df.select("service_date"), [(jan(1),), (jan(5),)])
    assert read_quarantined_rows(spark, table_path) == []


def test_retrying_interrupted_ingest_creates_no_duplicates(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {JANUARY: to_csv_lines([make_trip(), make_trip("2019-01-02 08:00:00")])},
    )
    table_path = str(tmp_path / "trips")
    with stopped_at(Storage, "move", after_calls=1):
        ingest.ingest_trip_files(spark, input_dir, table_path)
    assert_same_rows(
        ingest.ingest_trip_files(spark, input_dir, table_path).select("service_date"),
        [(jan(1),), (jan(2),)],
    )


def test_strict_ingest_fails_before_writing_to_table(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {JANUARY: [*to_csv_lines([make_trip()]), "cut"]}
    )
    with pytest.raises(RejectedInputError, match="field_count"):
        ingest.ingest_trip_files(spark, input_dir, str(tmp_path / "trips"), strict=True)
    assert not data_files(tmp_path / "trips")


def test_daily_job_reads_ingested_table(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {JANUARY: to_csv_lines([make_trip(), make_trip("2019-01-02 08:00:00")])},
    )
    ingest.ingest_trip_files(spark, input_dir, str(tmp_path / "trips"))
    metrics_df = daily.run_daily(
        spark, str(tmp_path / "trips"), str(tmp_path / "daily"), jan(2)
    )
    expected = [
        ("vendor_mean", 1, 10.0),
        ("zone_activity", 10, 1.0),
        ("extract", 0, 1.0),
    ]
    assert_same_rows(metrics_df.drop("service_date"), expected)


@pytest.mark.parametrize("job", [items.update_vendor_items, items.update_zone_items])
def test_item_jobs_filter_by_date_range_and_recover_from_interruption(
    spark, tmp_path, job
):
    january_lines = to_csv_lines(
        [make_trip() | {"tip_amount": "junk"}, make_trip("2019-01-09 08:00:00")]
    )
    input_dir = write_files(
        tmp_path / "in", {JANUARY: [*january_lines, "cut"], FEBRUARY: ERROR_PAGE[:1]}
    )
    store_path = str(tmp_path / "store")
    assert_same_rows(
        job(spark, input_dir, store_path, INITIAL_DATE_RANGE).select("service_date"),
        [(jan(1),)],
    )
    assert read_quarantined_rows(spark, store_path) == [("cut", "field_count")]

    with stopped_at(Storage, "move", after_calls=1):
        job(spark, input_dir, store_path)
    assert_same_rows(
        job(spark, input_dir, store_path),
        job(spark, input_dir, str(tmp_path / "fresh")),
    )
    assert read_quarantined_rows(spark, store_path) == [
        ("<html>", "unreadable_file"),
        ("cut", "field_count"),
    ]


@pytest.mark.parametrize(
    ("single_file", "inside"), [(False, "part-00000.csv"), (True, "")]
)
def test_extract_has_header_and_row_index_and_is_sorted_by_key(
    spark, tmp_path, single_file, inside
):
    trips = [
        make_trip("2019-01-01 09:00:00"),
        make_trip(total_amount=10.5),
        make_trip(total_amount=9),
        make_trip(total_amount=9),
    ]
    input_dir = write_files(tmp_path / "in", {JANUARY: to_csv_lines(trips)})
    extracts.publish_trip_extracts(
        spark, input_dir, str(tmp_path / "out"), DateRange(jan(1), jan(2)), single_file
    )

    header, *lines = (
        (tmp_path / "out" / "2019_01_01_df.csv" / inside).read_text().splitlines()
    )
    assert header.split(",") == extract_files.HEADER and header.startswith(",day,")
    assert lines == [
        "0,1,2019-01-01 08:00:00,2019-01-01 08:10:00,1,10,10,0.30,9.00,2.50,1,2",
        "1,1,2019-01-01 08:00:00,2019-01-01 08:10:00,1,10,10,0.30,10.50,2.50,1,1",
        "2,1,2019-01-01 09:00:00,2019-01-01 09:10:00,1,10,10,0.30,10.00,2.50,1,1",
    ]
    assert (
        tmp_path / "out" / "2019_01_02_df.csv" / inside
    ).read_text() == f"{header}\n"
    assert not (tmp_path / "out" / "2019_01_03_df.csv").exists()


def test_republish_clears_date_for_empty_input_but_not_for_corrupt_input(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    date_range = DateRange(jan(31), feb(1))
    initial_files = {
        JANUARY: to_csv_lines([make_trip("2019-01-31 08:00:00")]),
        FEBRUARY: to_csv_lines([make_trip()]),
    }
    extracts.publish_trip_extracts(
        spark, write_files(tmp_path / "in", initial_files), output, date_range
    )
    updated_dir = write_files(
        tmp_path / "in", {JANUARY: to_csv_lines([]), FEBRUARY: ERROR_PAGE}
    )
    assert_same_rows(
        extracts.publish_trip_extracts(spark, updated_dir, output, date_range).select(
            "service_date"
        ),
        [(feb(1),)],
    )


def test_interrupted_publish_leaves_no_partial_or_duplicate_extracts(spark, tmp_path):
    trips = [make_trip(f"2019-01-0{day} 08:00:00") for day in (1, 2, 3)]
    input_dir = write_files(tmp_path / "in", {JANUARY: to_csv_lines(trips)})
    output = str(tmp_path / "out")
    # The first three moves rename the part files; the fourth publishes the first date.
    with stopped_at(Storage, "move", after_calls=4):
        extracts.publish_trip_extracts(spark, input_dir, output, INITIAL_DATE_RANGE)
    assert extract_files.read_published_extracts(spark, output).count() == 1
    published_df = extracts.publish_trip_extracts(
        spark, input_dir, output, INITIAL_DATE_RANGE
    )
    assert_same_rows(published_df.select("day", "row_index"), [(1, 0), (2, 0), (3, 0)])


def test_next_run_completes_republish_interrupted_between_renames(spark, tmp_path):
    output = str(tmp_path / "out")
    first_day = DateRange(jan(1), jan(1))
    input_dir = write_files(tmp_path / "in", {JANUARY: to_csv_lines([make_trip()])})
    extracts.publish_trip_extracts(spark, input_dir, output, first_day)
    write_files(tmp_path / "in", {JANUARY: to_csv_lines([make_trip()] * 3)})
    with stopped_at(Storage, "move", after_calls=2):
        extracts.publish_trip_extracts(spark, input_dir, output, first_day)
    assert not Path(output, "2019_01_01_df.csv").exists()
    published_df = extracts.publish_trip_extracts(
        spark, input_dir, output, DateRange(jan(2), jan(2))
    )
    assert_same_rows(published_df.select("day", "counts"), [(1, 3)])


def test_part_files_split_on_minute_boundaries_and_load_from_both_sources(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extract_files, "PART_ROWS", 2)
    pickups = [
        "2008-12-01 09:00:00",
        *(f"2019-01-01 08:{minute:02}:00" for minute in range(22)),
        "2030-01-01 00:00:00",
    ]
    trips = [make_trip(pickup, source_month=jan(1)) for pickup in reversed(pickups)]
    input_dir = write_files(tmp_path / "in", {JANUARY: to_csv_lines(trips)})
    output = tmp_path / "out"
    published_df = extracts.publish_trip_extracts(
        spark, input_dir, str(output), INITIAL_DATE_RANGE
    )

    parts = {
        str(part): part.read_text().splitlines()
        for part in sorted(output.glob("*_df.csv/part-*"))
    }
    lines = [line.split(",") for part in parts.values() for line in part[1:]]
    assert len(parts) == 12 + 2
    assert [(int(line[0]), line[2]) for line in lines] == list(enumerate(pickups))
    for source in (
        str(output),
        write_table(tmp_path / "lines.parquet", to_line_rows(parts), FILE_LINES),
    ):
        combined_df = extracts.gather_extracts(
            spark, source, str(tmp_path / "gathered"), INITIAL_DATE_RANGE
        )
        assert_same_rows(
            combined_df.drop("file_path"), published_df.drop("file_name", "row_index")
        )
        assert (
            get_quarantine_table(spark, f"{tmp_path}/gathered/quarantine")
            .read()
            .isEmpty()
        )


def test_skewed_minute_is_split_across_part_files_and_fully_read_back(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 10)
    trips = [
        *(make_trip(seconds=seconds) for seconds in range(25, 0, -1)),
        make_trip("2019-01-02 08:00:00"),
    ]
    input_dir = write_files(tmp_path / "in", {JANUARY: to_csv_lines(trips)})
    output = str(tmp_path / "out")
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        published_df = extracts.publish_trip_extracts(
            spark, input_dir, output, INITIAL_DATE_RANGE
        )

    parts = sorted(Path(output, "2019_01_01_df.csv").glob("part-*"))
    lines = [
        line.split(",") for part in parts for line in part.read_text().splitlines()[1:]
    ]
    assert len(parts) == 3
    assert [(line[0], line[3][-2:]) for line in lines] == [
        (str(index), f"{index + 1:02}") for index in range(25)
    ]

    combined_df = extracts.gather_extracts(
        spark, output, str(tmp_path / "gathered"), INITIAL_DATE_RANGE
    )
    assert_same_rows(
        combined_df.drop("file_path"), published_df.drop("file_name", "row_index")
    )
    calendar_df = extracts.check_extract_calendar(
        spark, output, INITIAL_DATE_RANGE
    ).drop("folder")
    assert_same_rows(
        calendar_df,
        [(jan(1), "ok", 25, 0), (jan(2), "ok", 1, 0), (jan(3), "empty", 0, 0)],
    )


def test_gather_extracts_reports_gaps_and_overwrites_previous_table(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", EXTRACT_FILES) + "/a"
    output = str(tmp_path / "out")
    extracts.gather_extracts(spark, input_dir, output, DateRange(feb(28), feb(28)))
    combined_df = extracts.gather_extracts(
        spark, input_dir, output, DateRange(jan(20), jan(22))
    )
    assert_same_rows(combined_df.select("extract_date").distinct(), [(jan(20),)])
    gaps_df = spark.read.parquet(f"{output}/gaps").select("extract_date", "status")
    assert_same_rows(gaps_df, [(jan(21), "missing"), (jan(22), "unreadable")])
    rejected_df = get_quarantine_table(spark, f"{output}/quarantine").read()
    assert sorted(row.line for row in rejected_df.collect()) == sorted(
        ["0,1", *ERROR_PAGE]
    )


def test_preprocess_reads_training_table(spark, tmp_path):
    training_df = extracts.build_training_table(
        spark, write_files(tmp_path / "in", EXTRACT_FILES), str(tmp_path / "a")
    )
    assert training_df.select("row_id").distinct().count() == training_df.count()
    preprocessed_df = datasets.preprocess(
        spark, str(tmp_path / "a" / "training_rows"), str(tmp_path / "b")
    )
    label_columns = ["row_id", "duration_seconds"]
    assert_same_rows(
        preprocessed_df.select(label_columns),
        training_df.select(label_columns).dropna(),
    )


def test_scheduled_run_matches_standalone_jobs_after_interruption(spark, tmp_path):
    invalid_fields = [
        {"tip_amount": "junk"},
        {"vendorid": "junk"},
        {"pulocationid": "junk"},
    ]
    trips = [make_trip(), make_trip(vendorid=2), make_trip("2019-01-02 08:00:00")]
    trips += [
        make_trip(total_amount=40) | invalid_field for invalid_field in invalid_fields
    ]
    input_dir = write_files(
        tmp_path / "in",
        {JANUARY: [*to_csv_lines(trips), "cut"], f"late/{JANUARY}": ERROR_PAGE},
    )
    output_paths = scheduled.OutputPaths(
        *(f"{tmp_path}/together/{name}" for name in ("vendors", "zones", "extracts"))
    )
    with stopped_at(Storage, "move", after_calls=3):
        scheduled.publish_daily(spark, input_dir, output_paths, jan(2))
    metrics_df = scheduled.publish_daily(spark, input_dir, output_paths, jan(2)).select(
        "result", "item", "value"
    )
    expected = [
        ("vendor_mean", 1, 30.0),
        ("vendor_mean", 2, 10.0),
        ("zone_activity", 10, 4.0),
        ("extract", 0, 2.0),
    ]
    assert_same_rows(metrics_df, expected)

    jobs = (
        items.update_vendor_items,
        items.update_zone_items,
        extracts.publish_trip_extracts,
    )
    readers = (
        spark.read.parquet,
        spark.read.parquet,
        partial(extract_files.read_published_extracts, spark),
    )
    for job, read, destination in zip(jobs, readers, astuple(output_paths)):
        standalone_df = job(
            spark, input_dir, f"{destination}_alone", DateRange(jan(1), jan(1))
        )
        assert_same_rows(read(destination).select(standalone_df.columns), standalone_df)
        assert read_quarantined_rows(spark, destination) == read_quarantined_rows(
            spark, f"{destination}_alone"
        )


def test_scheduled_run_without_readable_input_fails_and_leaves_outputs_unchanged(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in", {JANUARY: ERROR_PAGE, FEBRUARY: to_csv_lines([make_trip()])}
    )
    output_paths = scheduled.OutputPaths(
        *(f"{tmp_path}/{name}" for name in ("vendors", "zones", "extracts"))
    )
    with pytest.raises(
        daily.MissingInputError, match="no readable monthly file of 2019-01"
    ):
        scheduled.publish_daily(spark, input_dir, output_paths, jan(2))
    assert not any(map(data_files, astuple(output_paths))) and len(
        read_quarantined_rows(spark, output_paths.extracts)
    ) == len(ERROR_PAGE)
