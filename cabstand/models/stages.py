"""Spark ML pipeline stages for the feature transformer and neural network.

They can be chained in a ``Pipeline``, tuned, evaluated and saved like built-in stages. Spark's imputer, scaler and
indexer are not drop-in replacements: they use an approximate median, sample standard deviation and string ordering.
"""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row

from cabstand.models.duration import DurationModel
from cabstand.models.training import TrainingSettings, train_network
from cabstand.models.transformer import FeatureTransformer, feature_vectors
from cabstand.session import cached


class _FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base model that stores its fitted state in a single JSON ``Param`` so Spark can save and load it."""

    learnt = Param(
        Params._dummy(),
        "learnt",
        "what fitting found, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, fitted_state: dict | None = None):
        super().__init__()
        self.set(self.learnt, json.dumps(fitted_state))

    def _learnt(self) -> dict:
        return json.loads(self.getOrDefault(self.learnt))


class FeatureEncoderModel(_FittedStage):
    """Encodes the seven features into a sparse ``features`` vector column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feature_vectors(dataset, FeatureTransformer(**self._learnt()))


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation, standardisation and one-hot encoding for the seven features."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        with cached(dataset):
            return FeatureEncoderModel(asdict(FeatureTransformer.fit(dataset)))


class DurationRegressorModel(_FittedStage):
    """Adds a ``prediction`` column, in seconds, computed from the seven features."""

    def duration_model(self) -> DurationModel:
        """Return the equivalent ``DurationModel`` for storage, registration and serving."""
        return DurationModel.from_row(Row(**self._learnt()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.duration_model().transform(dataset)


class DurationRegressor(
    Estimator,
    HasMaxIter,
    HasSeed,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits the feature transformer and network.

    The input must contain ``row_id``, the seven features and the label. ``maxIter`` is the number of epochs.
    """

    encoded = Param(
        Params._dummy(),
        "encoded",
        "whether inputs are one-hot encoded",
        TypeConverters.toBoolean,
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "rows in a mini-batch", TypeConverters.toInt
    )
    shards = Param(
        Params._dummy(),
        "shards",
        "tasks that share an epoch; None leaves it to the number of rows",
    )
    scaleRate = Param(
        Params._dummy(),
        "scaleRate",
        "whether the rate follows the shards",
        TypeConverters.toBoolean,
    )

    def __init__(self, settings: TrainingSettings = TrainingSettings()):
        super().__init__()
        for name, param in self._setting_params().items():
            self.set(param, getattr(settings, name))

    def _fit(self, dataset: DataFrame) -> DurationRegressorModel:
        param_values = {
            name: self.getOrDefault(param)
            for name, param in self._setting_params().items()
        }
        with cached(dataset):
            model, _ = train_network(
                dataset,
                FeatureTransformer.fit(dataset),
                TrainingSettings(**param_values),
            )
        return DurationRegressorModel(model.content())

    def _setting_params(self) -> dict[str, Param]:
        return {
            "encoded": self.encoded,
            "epochs": self.maxIter,
            "batch_size": self.batchSize,
            "learning_rate": self.stepSize,
            "seed": self.seed,
            "shards": self.shards,
            "scale_rate": self.scaleRate,
        }
