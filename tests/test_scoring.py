import json

import numpy as np
import pytest

from cabstand.jobs import scoring as jobs
from cabstand.jobs.registry import DURATION_GROUP
from cabstand.models import duration
from cabstand.operators import lookups
from cabstand.operators.catalogue import get_latest_approved_package
from cabstand.operators.requests import explode_trip_samples
from cabstand.plans import scoring
from cabstand.schemas import SCORING_REQUESTS, TRIPS
from cabstand.session import create_small_dataframe
from cabstand.sources.tables import load_table, get_table_path
from tests.builders import jan, make_request, make_trip, write_table
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_tables import BODIES

EDGE_CASE_STATUSES = {
    **dict.fromkeys([0, 1, 2, 3, 100], "ok"),
    **dict.fromkeys([*range(4, len(BODIES)), 203], "bad_body"),
    **dict.fromkeys(range(101, 107), "no_model"),
    **dict.fromkeys([200, 201], "bad_content_type"),
    202: "bad_accept",
}


def test_each_request_gets_first_matching_status(spark, odd_tables):
    responses_df = scoring.scoring_responses(spark, odd_tables)
    assert_same_rows(
        responses_df.select("request_id", "status"), EDGE_CASE_STATUSES.items()
    )
    assert_same_rows(responses_df.filter("request_id = 3"), [(3, "ok", 0, "[]")])


def test_responses_contain_predictions_in_sample_order(spark, small_tables):
    expected = run_sql(
        small_tables, f"{scoring.SCORE_REQUESTS_JOB_SQL} ORDER BY position"
    ).to_pylist()
    responses = scoring.scoring_responses(spark, small_tables).collect()
    assert (
        len(responses)
        == load_table(spark, small_tables, "scoring_requests").distinct().count()
    )
    for request_id, status, count, response in responses:
        predictions = [
            row["prediction"] for row in expected if row["request_id"] == request_id
        ]
        if status == "ok":
            assert count == len(predictions)
            np.testing.assert_allclose(json.loads(response), predictions, rtol=1e-9)
        else:
            assert (count, response, predictions) == (None, None, [])


def test_predictions_are_unchanged_above_model_group_and_broadcast_limits(
    spark, monkeypatch, odd_tables
):
    monkeypatch.setattr(duration, "MAX_GROUP_PARAMETERS", 1)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        scoring.score_requests_job(spark, odd_tables),
        odd_tables,
        scoring.SCORE_REQUESTS_JOB_SQL,
    )


def test_every_request_is_scored_or_quarantined(spark, tmp_path, odd_tables):
    input_paths = (
        get_table_path(odd_tables, name)
        for name in ("scoring_requests", "model_packages", "saved_models")
    )
    jobs.score_requests(spark, *input_paths, str(tmp_path))
    lines = [
        line
        for path in (tmp_path / "responses").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    scored = [(json.loads(line)["request_id"], "ok") for line in lines]
    rejected = (
        spark.read.parquet(f"{tmp_path}/refused")
        .select("request_id", "reason")
        .collect()
    )
    assert_same_rows(scored + rejected, EDGE_CASE_STATUSES.items())


def test_request_bodies_must_be_valid_json(spark):
    samples = [
        '{"day": 1, "day": 2, "x": 0, "x": 0}',
        '{"day": NaN}',
        '{"day": 01}',
        '{"day": 1,}',
        "{day: 1}",
    ]
    requests = [
        make_request(request_id, f'{{"samples": [{sample}]}}')
        for request_id, sample in enumerate(samples)
    ]
    exploded_df = explode_trip_samples(
        create_small_dataframe(spark, requests, SCORING_REQUESTS)
    )
    assert_same_rows(exploded_df.select("request_id", "day"), [(0, 2.0)])


def test_released_model_scores_only_requests_for_its_group(spark, medium_tables):
    packages_df = load_table(spark, medium_tables, "model_packages")
    replaced_id = get_latest_approved_package(packages_df, DURATION_GROUP).package_id
    released_id = packages_df.agg({"package_id": "max"}).first()[0] + 1
    before = run_sql(
        medium_tables, f"{scoring.SCORE_REQUESTS_JOB_SQL} ORDER BY request_id, position"
    ).to_pylist()
    after = sorted(scoring.release_and_score_requests(spark, medium_tables).collect())
    assert released_id in {row.package_id for row in after}
    for old, new in zip(before, after, strict=True):
        assert (new.request_id, new.position) == (old["request_id"], old["position"])
        assert new.package_id == (
            released_id if old["package_id"] == replaced_id else old["package_id"]
        )
        assert (new.prediction == pytest.approx(old["prediction"], rel=1e-9)) == (
            new.package_id != released_id
        )


def test_rescoring_overwrites_previous_scores(spark, tmp_path, odd_tables):
    for rows in (
        [make_trip(), make_trip("2019-01-02 08:00:00")],
        [make_trip(), make_trip()],
    ):
        trips_path = write_table(tmp_path / "trips.parquet", rows, TRIPS)
        scores_df = jobs.score_trips(
            spark,
            trips_path,
            get_table_path(odd_tables, "saved_models"),
            str(tmp_path / "scores"),
        )
    first, second = scores_df.collect()
    assert first == second and first.service_date == jan(1)
