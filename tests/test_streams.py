"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial

import pytest

from cabstand.jobs.daily import DailyResults
from cabstand.jobs.ingest import ingested_trips_table
from cabstand.jobs.scoring import score_requests
from cabstand.models.training import TrainingSettings
from cabstand.operators.catalogue import get_latest_approved_package
from cabstand.plans import files, streams
from cabstand.plans.stores import copy_of_vendor_store, cast_means_to_double
from cabstand.schemas import (
    EXTRACT_RECORD,
    FILE_LINES,
    SAVED_MODELS,
    SCORING_REQUESTS,
    TRIPS,
)
from cabstand.sinks.catalogue import Catalogue, ModelStore
from cabstand.sinks.quarantine import get_quarantine_path, get_quarantine_table
from cabstand.sources.tables import get_table_path
from cabstand.streaming import requests, retraining, trips
from cabstand.streaming.feed import Feed
from tests import odd_tables as odd
from tests.builders import (
    to_csv_lines,
    data_files,
    to_line_rows,
    make_request,
    make_saved_model,
    make_trip,
    write_files,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


class CrashBeforeCommitFeed(Feed):
    """A feed that fails after processing a micro-batch but before committing it, forcing a replay on restart."""

    def start(self, stream, batch_handler, *args, **kwargs):
        def process_then_crash(batch_df, batch):
            batch_handler(batch_df, batch)
            raise InterruptedError("stopped for the test")

        return super().start(stream, process_then_crash, *args, **kwargs)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a source file and runs the stream, optionally crashing and replaying the batch."""
    source = tmp_path / "feed.parquet"
    checkpoint = str(tmp_path / "progress")

    def run(start_stream, rows, schema, crash=False):
        write_table(source / f"{len(list(source.glob('*')))}.parquet", rows, schema)
        if crash:
            with pytest.raises(Exception, match="stopped for the test"):
                start_stream(
                    spark, CrashBeforeCommitFeed(str(source), checkpoint)
                ).awaitTermination()
        start_stream(spark, Feed(str(source), checkpoint)).awaitTermination()

    return run


@pytest.fixture
def deliver_odd_trips(deliver):
    def run(start_stream):
        for batch_index in range(3):
            deliver(
                start_stream,
                odd.TRIPS[::-1][batch_index::3],
                TRIPS,
                crash=batch_index == 1,
            )

    return run


def test_late_trips_update_vendor_items(spark, odd_tables, deliver_odd_trips):
    store = copy_of_vendor_store(spark, odd_tables)
    deliver_odd_trips(partial(trips.follow_vendor_items, store=store.path))
    assert_matches_sql(
        cast_means_to_double(store.read()), odd_tables, streams.STREAM_VENDOR_ITEMS_SQL
    )


def test_late_vendor_renumbers_ids_for_its_date(spark, tmp_path, deliver):
    for vendor_id in (2, 1):
        deliver(
            partial(trips.follow_vendor_items, store=f"{tmp_path}/out"),
            [make_trip(vendorid=vendor_id)],
            TRIPS,
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("id"), [("1101",), ("2102",)]
    )


def test_zone_qualifying_in_later_batch_includes_earlier_trips(
    spark, tmp_path, deliver
):
    store = trips.get_zone_activity_store(spark, f"{tmp_path}/out")
    for dropoff_zone, expected_counts in ((11, []), (10, [(2,)]), (None, [(3,)])):
        rows = [make_trip(dolocationid=dropoff_zone)]
        deliver(
            partial(trips.follow_zone_activity, store=store.path),
            rows,
            TRIPS,
            crash=dropoff_zone == 10,
        )
        assert_same_rows(store.read().select("count"), expected_counts)


@pytest.mark.parametrize("compact_every", [2, 100])
def test_duplicates_are_merged_across_batches(
    spark, tmp_path, odd_tables, deliver_odd_trips, compact_every
):
    deliver_odd_trips(
        partial(
            trips.follow_trip_extract,
            table=f"{tmp_path}/out",
            compact_every=compact_every,
        )
    )
    assert_matches_sql(
        trips.read_streamed_extract(spark, f"{tmp_path}/out"),
        odd_tables,
        streams.STREAM_TRIP_EXTRACT_SQL,
    )


def test_late_trip_is_appended_and_merged_only_on_compaction(spark, tmp_path, deliver):
    table_path = f"{tmp_path}/out"
    start_stream = partial(trips.follow_trip_extract, table=table_path, compact_every=3)
    deliver(start_stream, [make_trip(), make_trip("2019-01-02 08:00:00")], TRIPS)
    files_before = data_files(table_path)
    deliver(start_stream, [make_trip()], TRIPS)
    assert files_before.items() < data_files(table_path).items()
    deliver(start_stream, [make_trip()], TRIPS)
    assert_same_rows(
        spark.read.parquet(table_path).select("day", "counts"), [(1, 3), (2, 1)]
    )
    assert len(files_before.items() & data_files(table_path).items()) == 1


def test_mismatched_checkpoint_and_output_are_rejected(spark, tmp_path, deliver):
    deliver(
        partial(trips.follow_trip_extract, table=f"{tmp_path}/out"),
        [make_trip()],
        TRIPS,
    )
    source = f"{tmp_path}/feed.parquet"
    other_path = f"{tmp_path}/other"
    for start_stream in (
        partial(
            trips.follow_trip_extract,
            spark,
            Feed(source, other_path),
            f"{tmp_path}/out",
        ),
        partial(
            trips.follow_trip_extract,
            spark,
            Feed(source, f"{tmp_path}/progress"),
            other_path,
        ),
        partial(
            requests.follow_requests,
            spark,
            Feed(source, other_path),
            "catalogue",
            "models",
            f"{tmp_path}/out",
        ),
    ):
        with pytest.raises(ValueError, match="was not written under"):
            start_stream()


def test_model_change_rescores_all_trips(spark, tmp_path, deliver):
    store = trips.get_model_error_store(spark, f"{tmp_path}/out")
    models_path = tmp_path / "models.parquet"
    for trip_count, (model_id, seconds, mse) in enumerate(
        [(1, 0, 360_000), (2, 600, 0), (1, 0, 360_000)], start=1
    ):
        write_table(
            models_path,
            [make_saved_model(model_id, w3=[0.0] * 64, b3=seconds)],
            SAVED_MODELS,
        )
        deliver(
            partial(
                trips.follow_model_error, models=str(models_path), store=store.path
            ),
            [make_trip()],
            TRIPS,
        )
        assert_same_rows(store.read().select("trip_count", "mse"), [(trip_count, mse)])


def test_daily_model_error_includes_all_batches(
    spark, tmp_path, odd_tables, deliver_odd_trips
):
    store = trips.get_model_error_store(spark, f"{tmp_path}/out")
    models = get_table_path(odd_tables, "saved_models")
    deliver_odd_trips(
        partial(trips.follow_model_error, models=models, store=store.path)
    )
    assert_matches_sql(store.read(), odd_tables, streams.STREAM_MODEL_ERROR_SQL)


def test_files_are_ingested_and_rejects_quarantined_exactly_once(
    spark, tmp_path, odd_tables, deliver
):
    table_path = f"{tmp_path}/out"
    input_files = list(odd.TRIP_FILES.items())
    start_stream = partial(trips.follow_trip_files, table=table_path)
    deliver(start_stream, to_line_rows(dict(input_files[1:])), FILE_LINES)
    deliver(start_stream, to_line_rows(dict(input_files[:1])), FILE_LINES, crash=True)
    assert_matches_sql(
        ingested_trips_table(spark, table_path).read(),
        odd_tables,
        files.TRIP_CSV_INGEST_SQL,
    )
    rejected_df = (
        get_quarantine_table(spark, get_quarantine_path(table_path))
        .read()
        .drop("file_date")
    )
    assert_matches_sql(
        rejected_df.filter("reason != 'unreadable_file'"),
        odd_tables,
        files.TRIP_CSV_REJECTS_SQL,
    )


def test_late_csv_files_refresh_only_their_month(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    output_dir = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/progress"
    start_stream = partial(
        trips.follow_daily_results, spark, table=f"{tmp_path}/trips", output=output_dir
    )
    csv_files = {
        f"a/yellow_tripdata_2019-0{month}.csv": to_csv_lines([make_trip()])
        for month in (1, 2)
    }
    start_stream(
        Feed(
            write_files(landing_dir, csv_files | {"notes.txt": ["no trips"]}),
            checkpoint,
        )
    ).awaitTermination()
    february_files = data_files(f"{output_dir}/vendor_means/service_date=2019-02-01")

    write_files(
        landing_dir,
        {"b/yellow_tripdata_2019-01.csv": to_csv_lines([make_trip(total_amount=20)])},
    )
    with pytest.raises(Exception, match="stopped for the test"):
        start_stream(
            CrashBeforeCommitFeed(str(landing_dir), checkpoint)
        ).awaitTermination()
    start_stream(Feed(str(landing_dir), checkpoint)).awaitTermination()
    means_df = DailyResults.at(spark, output_dir).vendor_means.read()
    assert_same_rows(means_df.select("month", "total_amount"), [(1, 15.0), (2, 10.0)])
    assert (
        data_files(f"{output_dir}/vendor_means/service_date=2019-02-01")
        == february_files
    )


def test_file_refreshes_only_its_current_and_previous_dates_even_after_crash(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"
    table = f"{tmp_path}/trips"

    def ingest_file(subdir, checkpoint, *days):
        lines = to_csv_lines([make_trip(f"2019-01-0{day} 08:00:00") for day in days])
        source = write_files(
            landing_dir / subdir, {"yellow_tripdata_2019-01.csv": lines}
        )
        trips.follow_daily_results(
            spark, Feed(source, f"{tmp_path}/{checkpoint}"), table, output_dir
        ).awaitTermination()

    def crash(*_):
        raise RuntimeError("stopped for the test")

    ingest_file("a", "first", 1)
    first_day_partitions = [
        f"{output_dir}/{name}/service_date=2019-01-01"
        for name in ("vendor_means", "extracts")
    ]
    files_before = list(map(data_files, first_day_partitions))
    ingest_file("b", "second", 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DailyResults, "recompute", crash)
        ingest_file("b", "third", 3)
    ingest_file("b", "third", 3)
    assert_same_rows(
        DailyResults.at(spark, output_dir).vendor_means.read().select("day"),
        [(1,), (3,)],
    )
    assert (
        all(files_before)
        and list(map(data_files, first_day_partitions)) == files_before
    )


def test_requests_are_deduplicated_across_batches(spark, tmp_path, odd_tables, deliver):
    start_stream = partial(
        requests.follow_requests,
        catalogue=get_table_path(odd_tables, "model_packages"),
        models=get_table_path(odd_tables, "saved_models"),
        output=f"{tmp_path}/out",
    )
    deliver(start_stream, odd.EDGE_CASE_REQUESTS[::2], SCORING_REQUESTS)
    deliver(start_stream, odd.EDGE_CASE_REQUESTS, SCORING_REQUESTS, crash=True)
    predictions_df = requests.read_streamed_predictions(spark, f"{tmp_path}/out")
    assert_matches_sql(predictions_df, odd_tables, streams.STREAM_SCORE_REQUESTS_SQL)
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused").select("request_id")
    assert 0 < rejected_df.count() == rejected_df.distinct().count()


def test_only_improved_models_are_promoted_once_and_served(spark, tmp_path, deliver):
    def make_extract(day):
        rows = [
            make_trip(
                f"2019-01-{day:02} 08:{i % 60:02}:00", 200 * (i % 7), pulocationid=i % 7
            )
            for i in range(900)
        ]
        return to_line_rows(
            {f"2019_01_{day:02}_df.csv": to_csv_lines(rows, EXTRACT_RECORD.names)}
        )

    catalogue = Catalogue(spark, f"{tmp_path}/catalogue")
    model_store = ModelStore(spark, f"{tmp_path}/models")
    output_dir = f"{tmp_path}/out"
    start_stream = partial(
        retraining.follow_extracts_and_retrain,
        catalogue=catalogue.path,
        models=model_store.path,
        output=output_dir,
    )
    deliver(start_stream, make_extract(1), FILE_LINES)
    deliver(start_stream, make_extract(2), FILE_LINES, crash=True)
    deliver(
        start_stream, to_line_rows({"2019_01_03_df.csv": odd.ERROR_PAGE}), FILE_LINES
    )
    deliver(
        partial(start_stream, settings=TrainingSettings(learning_rate=1e-5)),
        make_extract(4),
        FILE_LINES,
    )
    deliver(partial(start_stream, min_growth=0.5), make_extract(5), FILE_LINES)
    assert spark.read.parquet(f"{output_dir}/training_rows").count() == 3600

    log_df = retraining.read_retraining_log(spark, output_dir)
    decisions_df = log_df.selectExpr(
        "batch", "train_rows + test_rows", "promoted", "version"
    )
    assert_same_rows(
        decisions_df, [(0, 900, True, 1), (1, 1800, True, 2), (3, 2700, False, None)]
    )
    assert catalogue.read().count() == model_store.read().count() == 2

    request_rows = [make_request(1, '{"samples": [{"PULocationID": 5}]}')]
    requests_path = write_table(
        tmp_path / "requests.parquet", request_rows, SCORING_REQUESTS
    )
    response = score_requests(
        spark, requests_path, catalogue.path, model_store.path, f"{tmp_path}/answers"
    ).first()
    assert (
        response.package_id
        == get_latest_approved_package(catalogue.read(), "trip-duration").package_id
        == 2
    )
    assert response.prediction == pytest.approx(1000, abs=100)


def test_retraining_on_standard_tables_promotes_model(spark, medium_tables):
    (decision,) = streams.stream_retrain_and_promote(spark, medium_tables).collect()
    assert (
        decision.promoted
        and decision.mse < decision.mean_predictor_mse
        and decision.version > 1
    )


def test_retraining_uses_all_edge_case_extracts_and_applies_quality_gate(
    spark, odd_tables, empty_tables
):
    (decision,) = streams.stream_retrain_and_promote(spark, odd_tables).collect()
    labels = run_sql(odd_tables, files.EXTRACT_TRAINING_ROWS_SQL)[
        "duration"
    ].drop_null()
    assert decision.train_rows + decision.test_rows == len(labels)
    assert decision.serving_mse is None and decision.promoted == (
        decision.mse <= decision.mean_predictor_mse
    )
    assert streams.stream_retrain_and_promote(spark, empty_tables).isEmpty()


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing to follow"):
        trips.follow_zone_activity(
            spark,
            Feed(f"{tmp_path}/trips.parquet", f"{tmp_path}/progress"),
            f"{tmp_path}/out",
        )
