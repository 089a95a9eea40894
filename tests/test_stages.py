import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import TrainValidationSplit

from cabstand.jobs.datasets import Dataset
from cabstand.models.evaluation import mean_predictor_mse
from cabstand.models.stages import DurationRegressor, FeatureEncoder
from cabstand.models.training import TrainingSettings, train_network
from cabstand.operators.training_rows import build_labelled_dataset
from cabstand.schemas import LABEL, TRAINING_ROWS
from cabstand.session import create_small_dataframe
from tests.builders import make_learnable_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def data(spark) -> Dataset:
    return Dataset(
        build_labelled_dataset(
            create_small_dataframe(spark, make_learnable_rows(600), TRAINING_ROWS)
        )
    )


@pytest.mark.parametrize("network", [True, False])
def test_pipeline_beats_mean_baseline_and_predictions_match_after_reload(
    tmp_path, data, network
):
    stages = (
        [DurationRegressor()]
        if network
        else [FeatureEncoder(), LinearRegression(labelCol=LABEL, regParam=1.0)]
    )
    fitted = Pipeline(stages=stages).fit(data.train)
    fitted.save(f"{tmp_path}/model")
    before_df, after_df = (
        model.transform(data.test)
        for model in (fitted, PipelineModel.load(f"{tmp_path}/model"))
    )
    assert_same_rows(
        after_df.select("row_id", "prediction"),
        before_df.select("row_id", "prediction"),
    )
    assert RegressionEvaluator(labelCol=LABEL, metricName="mse").evaluate(
        after_df
    ) < mean_predictor_mse(data.rows)


def test_tuning_selects_best_learning_rate_and_matches_train_network(data):
    regressor = DurationRegressor(TrainingSettings(epochs=1))
    param_grid = [{regressor.stepSize: rate} for rate in (1e-6, 0.01)]
    tuner = TrainValidationSplit(
        estimator=regressor,
        estimatorParamMaps=param_grid,
        evaluator=RegressionEvaluator(labelCol=LABEL),
        seed=1,
    )
    best_model = tuner.fit(data.train).bestModel.duration_model()
    expected, _ = train_network(
        data.train, data.transformer(), TrainingSettings(epochs=1, learning_rate=0.01)
    )
    assert best_model.network.parameters == pytest.approx(expected.network.parameters)
