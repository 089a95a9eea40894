import json
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from cabstand.jobs import registry, training
from cabstand.jobs.datasets import open_dataset
from cabstand.models import duration, fine_tuning
from cabstand.models.duration import get_latest_model
from cabstand.models.training import TrainingSettings, train_network
from cabstand.operators.catalogue import (
    NoApprovedPackageError,
    apply_quality_gate,
    get_latest_approved_package,
)
from cabstand.plans import daily, features, files, models, scoring
from cabstand.schemas import (
    DROPOFF,
    FEATURES,
    LABEL,
    PICKUP,
    SAVED_MODELS,
    TRAINING_ROWS,
)
from cabstand.session import temporary_settings
from cabstand.sinks.catalogue import Catalogue
from cabstand.sources.tables import load_table, get_table_path
from tests.builders import (
    data_files,
    make_learnable_rows,
    make_saved_model,
    stopped_at,
    make_training_row,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.dense_model import LAYERS, dense_gradient, dense_predictions


def load_labelled_split(
    tables_dir: str, split: str
) -> tuple[list[int], list[list], np.ndarray]:
    """Return the row IDs, features and labels of the train or test split."""
    query = f"{features.PREPROCESS_JOB_SQL} WHERE split = '{split}' ORDER BY row_id"
    rows = run_sql(tables_dir, query).to_pylist()
    inputs = [[row[name] for name in FEATURES] for row in rows]
    return (
        [row["row_id"] for row in rows],
        inputs,
        np.array([row[LABEL] for row in rows]),
    )


def assert_beats_mean_baseline(predictions, labels, train_labels):
    valid_mask = (labels >= 0) & (labels <= 7200)
    mse, baseline_mse = (
        np.mean((y_pred - labels)[valid_mask] ** 2)
        for y_pred in (predictions, np.mean(train_labels))
    )
    assert np.isfinite(predictions).all() and mse <= 0.8 * baseline_mse


@pytest.fixture
def rows_path(tmp_path) -> str:
    return write_table(
        tmp_path / "training_rows.parquet", make_learnable_rows(400), TRAINING_ROWS
    )


def test_exported_weights_accept_unscaled_features_and_beat_mean_baseline(
    spark, medium_tables
):
    parameters = models.train_network_job(spark, medium_tables).collect()
    layers = {
        1: np.full((8, 32), np.nan),
        2: np.full((33, 64), np.nan),
        3: np.full((65, 1), np.nan),
    }
    for layer, unit, input_index, weight in parameters:
        layers[layer][input_index, unit] = weight
    assert len(parameters) == 2433

    with open_dataset(spark, get_table_path(medium_tables, "training_rows")) as data:
        test_matrix = np.array(
            data.transformer().fill(data.test).select(*FEATURES, LABEL).collect()
        )
    activations = test_matrix[:, :-1]
    for weights, activation_fn in zip(
        layers.values(), (partial(np.maximum, 0), np.tanh, np.ravel)
    ):
        activations = activation_fn(activations @ weights[:-1] + weights[-1])
    assert_beats_mean_baseline(
        activations, test_matrix[:, -1], load_labelled_split(medium_tables, "train")[2]
    )


def test_workflow_scores_every_test_row_and_beats_mean_baseline(spark, medium_tables):
    scored = np.array(sorted(models.duration_model_job(spark, medium_tables).collect()))
    row_ids, _, labels = load_labelled_split(medium_tables, "test")
    np.testing.assert_allclose(scored[:, :2], np.column_stack([row_ids, labels]))
    assert_beats_mean_baseline(
        scored[:, 2], labels, load_labelled_split(medium_tables, "train")[2]
    )


def test_training_and_validation_loss_decrease_in_second_epoch(spark, medium_tables):
    first, second = (
        models.duration_loss_history(spark, medium_tables).orderBy("epoch").collect()
    )
    assert second.loss < first.loss and second.validation_loss < first.validation_loss
    assert second.validation_loss < np.var(
        load_labelled_split(medium_tables, "test")[2]
    )


def test_model_trained_on_trips_scores_full_extract_and_beats_mean_baseline(
    spark, medium_tables
):
    scored_df = models.trips_to_duration_model(spark, medium_tables)
    key_cols = scored_df.columns[:9]
    assert_same_rows(
        scored_df.select(key_cols),
        daily.trip_extract(spark, medium_tables).select(key_cols),
    )
    scored_pdf = scored_df.select("split", LABEL, "prediction").toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    assert 0.27 <= len(test_pdf) / len(scored_pdf) <= 0.33
    assert_beats_mean_baseline(
        test_pdf.prediction.to_numpy(), test_pdf[LABEL].to_numpy(), train_pdf[LABEL]
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    "plan",
    [
        models.train_network_job,
        models.duration_model_job,
        models.duration_loss_history,
        models.trips_to_duration_model,
        models.extracts_to_duration_model,
        models.linear_duration_baseline,
        scoring.release_and_score_requests,
    ],
)
def test_edge_case_tables_produce_finite_results(spark, request, plan, tables):
    values = [row[-1] for row in plan(spark, request.getfixturevalue(tables)).collect()]
    assert np.isfinite(values).all() and (values or tables == "empty_tables")


def test_weights_depend_only_on_training_rows_and_model_round_trips(spark, rows_path):
    with open_dataset(spark, rows_path) as data:
        transformer = data.transformer()
        model, history = train_network(data.train, transformer, validation=data.test)
        with temporary_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
        ):
            retrained, _ = train_network(data.train.repartition(5), transformer)
        np.testing.assert_allclose(
            retrained.network.parameters, model.network.parameters, rtol=1e-9
        )
        reloaded = get_latest_model(model.to_table(spark))
        assert reloaded.model_id == model.model_id
        assert sorted(reloaded.transform(data.test).collect()) == sorted(
            model.transform(data.test).collect()
        )
    assert [epoch.epoch for epoch in history] == [1, 2]
    assert (
        history[1].loss < history[0].loss
        and history[1].validation_loss < history[0].validation_loss
    )


def test_fixed_shard_count_and_learning_rate_are_used_and_recorded(
    spark, tmp_path, rows_path
):
    settings = TrainingSettings(
        epochs=1, learning_rate=0.004, shards=3, scale_rate=False
    )
    assert settings.schedule(10) == settings.schedule(10**9) == (3, 0.008)
    training.train_duration_model(spark, rows_path, f"{tmp_path}/out", settings)
    (epoch,) = json.loads((tmp_path / "out" / "history.json").read_text())
    assert (epoch["shards"], epoch["peak_rate"]) == (3, 0.008)


def test_training_from_extracts_scores_all_rows_and_rerun_is_noop(
    spark, tmp_path, medium_tables
):
    source = get_table_path(medium_tables, "extract_lines")
    run = partial(
        training.train_from_extracts, spark, source, str(tmp_path), files.TRAINING_DATES
    )
    scored_pdf = run().toPandas()
    extract_rows = (
        run_sql(medium_tables, files.GATHER_EXTRACTS_JOB_SQL)
        .select([PICKUP, DROPOFF])
        .drop_null()
    )
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    assert (
        len(scored_pdf) == len(extract_rows)
        and 0.27 <= len(test_pdf) / len(scored_pdf) <= 0.33
    )
    assert (
        scored_pdf.groupby([PICKUP, DROPOFF, *FEATURES], dropna=False)
        .split.nunique()
        .max()
        == 1
    )
    assert spark.read.parquet(
        f"{tmp_path}/preprocess/datasets/split=train"
    ).count() == len(train_pdf)
    np.testing.assert_allclose(
        scored_pdf.test_mse, np.mean((test_pdf.prediction - test_pdf[LABEL]) ** 2)
    )
    assert_beats_mean_baseline(
        test_pdf.prediction.to_numpy(), test_pdf[LABEL].to_numpy(), train_pdf[LABEL]
    )
    assert not spark.read.parquet(f"{tmp_path}/gather/gaps").isEmpty()

    files_before = data_files(tmp_path)
    run()
    assert data_files(tmp_path) == files_before


def test_restart_reuses_completed_stages_until_inputs_change(
    spark, tmp_path, rows_path
):
    output_dir = tmp_path / "out"
    run = partial(training.run_duration_workflow, spark, rows_path, str(output_dir))
    with stopped_at(training, "train_network"):
        run()
    preprocess_files = data_files(output_dir / "preprocess")
    squared_errors = [(row.prediction - row[LABEL]) ** 2 for row in run().collect()]
    report = json.loads((output_dir / "evaluate" / "evaluation.json").read_text())
    history = json.loads((output_dir / "train" / "history.json").read_text())
    assert report["regression_metrics"]["mse"]["value"] == pytest.approx(
        np.mean(squared_errors)
    )
    assert history[-1]["validation_loss"] == pytest.approx(np.mean(squared_errors))

    all_files = data_files(output_dir)
    model_files = data_files(output_dir / "train")
    run()
    assert data_files(output_dir) == all_files
    run(TrainingSettings(epochs=1))
    assert (
        data_files(output_dir / "preprocess") == preprocess_files
        and data_files(output_dir / "train") != model_files
    )
    write_table(
        tmp_path / "training_rows.parquet", make_learnable_rows(50), TRAINING_ROWS
    )
    assert run(TrainingSettings(epochs=1)).count() < len(squared_errors)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_linear_baseline_matches_closed_form_ridge_solution(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    inputs = defaultdict(list)
    for row in run_sql(
        tables_dir, f"{features.HOLDOUT_FEATURE_VECTORS_SQL} ORDER BY row_id"
    ).to_pylist():
        one_hot = np.isin(np.arange(1, row["width"]), row["hot_slots"])
        inputs[row["split"]].append([row["surcharge_scaled"], *one_hot])
    labels = load_labelled_split(tables_dir, "train")[2]
    feature_means = np.mean(inputs["train"], axis=0)
    centred = inputs["train"] - feature_means
    regularised_gram = centred.T @ centred + 0.01 * len(labels) * np.eye(
        len(feature_means)
    )
    expected = (inputs["test"] - feature_means) @ np.linalg.solve(
        regularised_gram, centred.T @ labels
    ) + labels.mean()
    predictions = [
        row.prediction
        for row in sorted(models.linear_duration_baseline(spark, tables_dir).collect())
    ]
    np.testing.assert_allclose(predictions, expected, atol=0.1, rtol=0)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_resumed_training_matches_reference_adam(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    saved_models = load_table(spark, tables_dir, "saved_models").collect()
    model = max(saved_models, key=lambda row: (row.saved_at, row.model_id)).asDict()
    splits = [load_labelled_split(tables_dir, split)[1:] for split in ("train", "test")]
    m = dict.fromkeys(LAYERS, 0.0)
    v = dict.fromkeys(LAYERS, 0.0)
    expected = []
    for step in range(6):
        expected.append(
            [
                step,
                *(np.mean((dense_predictions(model, x) - y) ** 2) for x, y in splits),
            ]
        )
        for layer, gradient in dense_gradient(model, *splits[0]).items():
            m[layer] = 0.9 * m[layer] + 0.1 * gradient
            v[layer] = 0.999 * v[layer] + 0.001 * gradient**2
            m_hat = m[layer] / (1 - 0.9 ** (step + 1))
            v_hat = v[layer] / (1 - 0.999 ** (step + 1))
            model[layer] = model[layer] - 0.001 * m_hat / (np.sqrt(v_hat) + 1e-7)
    np.testing.assert_allclose(
        sorted(models.resume_network_training(spark, tables_dir).collect()),
        expected,
        rtol=1e-9,
    )


def test_resumed_training_on_empty_input_returns_null_losses(spark, empty_tables):
    assert_same_rows(
        models.resume_network_training(spark, empty_tables),
        [(step, None, None) for step in range(6)],
    )


def test_resuming_after_crash_gives_same_losses_and_preserves_original_model(
    spark, tmp_path, rows_path
):
    model_path = write_table(
        tmp_path / "models" / "one.parquet",
        [make_saved_model(1, encoded=False)],
        SAVED_MODELS,
    )
    model_files = data_files(tmp_path / "models")
    run = partial(training.resume_training, spark, model_path, rows_path)
    with stopped_at(fine_tuning, "_update", after_calls=2):
        run(str(tmp_path / "stopped"), steps=3)
    checkpoint_files = data_files(tmp_path / "stopped")
    losses = run(str(tmp_path / "stopped"), steps=3).collect()
    assert_same_rows(losses, run(str(tmp_path / "straight"), steps=3))
    assert (
        len(checkpoint_files) == 2
        and checkpoint_files.items() < data_files(tmp_path / "stopped").items()
    )
    assert data_files(tmp_path / "models") == model_files

    metrics = training.evaluate_models(
        spark, f"{tmp_path}/stopped/model", rows_path, f"{tmp_path}/reports"
    ).first()
    report = json.loads(
        (
            tmp_path / "reports" / f"model_id={metrics.model_id}" / "evaluation.json"
        ).read_text()
    )
    assert metrics.mse == pytest.approx(losses[-1].test_mse)
    assert report == {
        "regression_metrics": {
            "mse": {"value": metrics.mse, "standard_deviation": "NaN"}
        }
    }


def test_all_models_are_evaluated_when_group_parameter_limit_is_exceeded(
    spark, monkeypatch, odd_tables
):
    monkeypatch.setattr(duration, "MAX_GROUP_PARAMETERS", 1)
    assert_matches_sql(
        models.evaluate_models_job(spark, odd_tables),
        odd_tables,
        models.EVALUATE_MODELS_JOB_SQL,
    )


def test_best_passing_model_is_served_and_registration_is_idempotent(spark, tmp_path):
    data_path = write_table(
        tmp_path / "rows.parquet",
        [make_training_row(i) for i in range(20)],
        TRAINING_ROWS,
    )
    biases = {1: 610.0, 2: 620.0, 3: 580.0, 4: 621.0}
    candidates = [
        make_saved_model(model_id, w3=[0.0] * 64, b3=seconds)
        for model_id, seconds in biases.items()
    ]
    models_path = write_table(tmp_path / "models.parquet", candidates, SAVED_MODELS)
    catalogue = Catalogue(spark, str(tmp_path / "catalogue"))
    register = partial(
        registry.register_models,
        spark,
        models_path,
        data_path,
        catalogue.path,
        max_mse=400,
    )

    register(group="fleet", status="PendingManualApproval")
    with pytest.raises(NoApprovedPackageError, match="'fleet' has no package"):
        get_latest_approved_package(catalogue.read(), "fleet")
    for _ in range(2):
        decisions_df = register(group="fleet", model_store=f"{tmp_path}/kept")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept").select("model_id"), [(1,), (2,), (3,)]
    )
    assert_same_rows(
        decisions_df.where("NOT admitted"),
        [(4, decisions_df.first().test_rows, 441.0, 400.0, False)],
    )
    packages_df = catalogue.read().select("package_id", "version", "model_id")
    assert_same_rows(
        packages_df,
        [(i, i, model_id) for i, model_id in enumerate([2, 3, 1] * 2, start=1)],
    )
    assert get_latest_approved_package(catalogue.read(), "fleet").model_id == 1
    assert (
        sorted(row.value for row in apply_quality_gate(catalogue.read()).collect())
        == [100.0] * 2 + [400.0] * 4
    )
    with pytest.raises(ValueError, match="status must be one of"):
        register(status="approved")


def test_release_registers_passing_model_once_and_stores_it_for_serving(
    spark, tmp_path, rows_path
):
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue")
    store_path = f"{tmp_path}/models"
    release = partial(
        registry.release_model,
        spark,
        rows_path,
        f"{tmp_path}/run",
        catalogue.path,
        store_path,
    )
    assert not release(max_mse=0).first().admitted and catalogue.read().isEmpty()
    decision = release().first()
    assert decision.admitted and release().first() == decision
    assert_same_rows(
        catalogue.read().select("version", "model_id"), [(1, decision.model_id)]
    )

    (stored_model,) = spark.read.parquet(store_path).collect()
    _, inputs, labels = load_labelled_split(str(tmp_path), "test")
    assert decision.mse == pytest.approx(
        np.mean((dense_predictions(stored_model.asDict(), inputs) - labels) ** 2)
    )
