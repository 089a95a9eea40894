import pytest

from cabstand.date_range import ALL_DATES, DateRange
from cabstand.schemas import DATE, INT, STRING, build_schema
from cabstand.session import create_small_dataframe
from cabstand.sinks import swap
from cabstand.sinks.dated_table import DatedTable
from cabstand.storage import Storage
from tests.builders import data_files, feb, jan, stopped_at
from tests.comparison import assert_same_rows

SCHEMA = build_schema(service_date=DATE, file_path=STRING, value=INT)
EXISTING_ROWS = [
    (jan(1), "a", 1),
    (jan(1), "b", 2),
    (jan(2), "a", 3),
    (feb(1), "c", 4),
    (None, "a", 5),
]


@pytest.fixture
def frame(spark):
    return lambda rows: create_small_dataframe(
        spark, (dict(zip(SCHEMA.names, row)) for row in rows), SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, frame) -> DatedTable:
    table = DatedTable(spark, str(tmp_path / "a table"), SCHEMA)
    table.append(frame(EXISTING_ROWS))
    return table


def test_reading_missing_table_returns_no_rows(spark, tmp_path):
    assert DatedTable(spark, str(tmp_path / "absent"), SCHEMA).read().collect() == []


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_clears_stale_partitions_only_within_date_range(
    spark, tmp_path, frame, file_format
):
    table = DatedTable(spark, str(tmp_path), SCHEMA, file_format=file_format)
    table.replace(frame(EXISTING_ROWS), ALL_DATES)
    (tmp_path / "_notes.txt").write_text("not part of the table")
    february_files = data_files(tmp_path / "service_date=2019-02-01")
    table.replace(frame([(jan(1), "z", 9)]), DateRange(jan(1), jan(31)))
    assert_same_rows(table.read(), [(jan(1), "z", 9), *EXISTING_ROWS[3:]])
    assert data_files(tmp_path / "service_date=2019-02-01") == february_files
    assert (tmp_path / "_notes.txt").exists()


def test_upsert_replaces_only_matching_keys(table, frame):
    table.upsert(
        frame([(jan(1), "a", 9), (jan(3), "a", 8)]), ["service_date", "file_path"]
    )
    assert_same_rows(
        table.read(), [(jan(1), "a", 9), (jan(3), "a", 8), *EXISTING_ROWS[1:]]
    )


def test_new_file_is_appended_without_rewriting(table, frame):
    files_before = data_files(table.path)
    df = frame([(jan(1), "d", 6)])
    table.reload_files(df, df.withColumnRenamed("service_date", "file_date"))
    assert_same_rows(table.read(), [*EXISTING_ROWS, (jan(1), "d", 6)])
    assert files_before.items() < data_files(table.path).items()


def test_reloading_file_deletes_its_old_rows_from_all_partitions(table, frame):
    df = frame([(jan(3), "a", 6)])
    table.reload_files(df, df.withColumnRenamed("service_date", "file_date"))
    assert_same_rows(
        table.read(), [(jan(1), "b", 2), (feb(1), "c", 4), (jan(3), "a", 6)]
    )


def test_interrupted_upsert_recovers_rows_without_duplicates(spark, table, frame):
    keys = ["service_date", "file_path"]
    # Simulate the worst-case failure: the old partition is removed but its replacement is not yet in place.
    with stopped_at(Storage, "move", after_calls=1):
        table.upsert(frame([(jan(1), "a", 9)]), keys)
    assert jan(1) not in table.stored_dates()

    reopened_table = DatedTable(spark, table.path, SCHEMA)
    reopened_table.upsert(frame([(jan(1), "a", 10)]), keys)
    reopened_table.recover()
    assert_same_rows(reopened_table.read(), [(jan(1), "a", 10), *EXISTING_ROWS[1:]])


@pytest.mark.parametrize("renames", range(5))
def test_recover_completes_rewrite_interrupted_at_any_rename(table, frame, renames):
    rows = [(jan(1), "z", 7), (jan(8), "z", 8), (jan(9), "z", 9)]
    with stopped_at(Storage, "move", after_calls=renames):
        table.rewrite(frame(rows), [jan(1), jan(2), jan(8), jan(9)])
    table.recover()
    assert_same_rows(table.read(), [*rows, *EXISTING_ROWS[3:]])


def test_partially_staged_rewrite_leaves_table_unchanged(table, frame):
    with stopped_at(Storage, "write_json"):
        table.rewrite(frame([]), [jan(1)], change="first")
    assert not table.has_applied("first")
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_named_rewrite_is_reported_as_applied_once_staged(table, frame):
    with stopped_at(swap, "_finish"):
        table.rewrite(frame([]), [jan(1)], change="first")
    assert table.has_applied("first") and not table.has_applied("second")
    assert_same_rows(table.read(), EXISTING_ROWS[2:])


@pytest.mark.parametrize("write", [DatedTable.replace, DatedTable.rewrite])
def test_overwriting_and_clearing_partitions_runs_no_more_jobs_than_initial_write(
    spark, tmp_path, frame, write
):
    table = DatedTable(spark, str(tmp_path), SCHEMA)
    days = [jan(day) for day in range(1, 21)]

    def write_and_count_jobs(rows: list[tuple]) -> int:
        job_group = f"{tmp_path}/{len(rows)}"
        spark.sparkContext.setJobGroup(job_group, "counted by a test")
        write(table, frame(rows), days)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        write_and_count_jobs([(day, "a", 1) for day in days])
        >= write_and_count_jobs([(jan(1), "b", 2)])
        > 0
    )
    assert_same_rows(table.read(), [(jan(1), "b", 2)])


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(jan(2), jan(1))
