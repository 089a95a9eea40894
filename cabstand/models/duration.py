"""A trip-duration model, which chains a transformer and a network, and the table that such models are kept in."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabstand.models.batches import as_matrix
from cabstand.models.network import Inputs, Network
from cabstand.models.transformer import FeatureTransformer
from cabstand.schemas import CATEGORICAL_FEATURES, FEATURES, SAVED_MODELS, SURCHARGE
from cabstand.session import create_small_dataframe

LAYERS = ("w1", "b1", "w2", "b2", "w3", "b3")

# Models are sent to tasks in batches of about this many parameters (32 MB), regardless of how many are stored.
MAX_GROUP_PARAMETERS = 4_000_000


@dataclass(frozen=True)
class DurationModel:
    """Predicts trip duration in seconds, from encoded features if ``encoded``, else the seven imputed features."""

    transformer: FeatureTransformer
    network: Network
    encoded: bool

    @classmethod
    def from_row(cls, row: Row) -> "DurationModel":
        """Deserialise a model from a row of the saved-models table."""
        transformer = FeatureTransformer(
            fills={
                name: value if name == SURCHARGE else int(value)
                for name, value in zip(FEATURES, row.fills)
            },
            means={SURCHARGE: row.surcharge_mean},
            scales={SURCHARGE: row.surcharge_scale},
            categories=dict(zip(CATEGORICAL_FEATURES, row.categories)),
        )
        return cls(
            transformer,
            Network.from_layers(*(row[layer] for layer in LAYERS)),
            row.encoded,
        )

    @property
    def model_id(self) -> int:
        """A deterministic content hash, so saving the same model twice never creates a duplicate."""
        return int(hashlib.sha256(repr(self.content()).encode()).hexdigest()[:15], 16)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row saved-models DataFrame with the current UTC timestamp."""
        saved_at = datetime.now(UTC).replace(tzinfo=None)
        row = {"model_id": self.model_id, "saved_at": saved_at, **self.content()}
        return create_small_dataframe(spark, [row], SAVED_MODELS)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the seven features. Supports streaming DataFrames."""

        @F.arrow_udf("double")
        def predict_seconds(features: pa.Array) -> pa.Array:
            return pa.array(self.predict(as_matrix(features.flatten())))

        features = F.struct(
            *(F.col(name).cast("double").alias(name) for name in FEATURES)
        )
        return rows.withColumn("prediction", predict_seconds(features))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict durations in seconds from a seven-column feature matrix, with missing values as NaN."""
        return self.network.predict(self.inputs(features))

    def inputs(self, features: np.ndarray) -> Inputs:
        """Convert a seven-column feature matrix to network inputs. One-hot encodings stay sparse."""
        imputed = np.where(np.isnan(features), self._fills(), features)
        if not self.encoded:
            return Inputs(
                np.broadcast_to(np.arange(len(FEATURES)), imputed.shape), imputed
            )
        indices = np.zeros(imputed.shape, np.intp)
        values = np.zeros(imputed.shape)
        for index, (name, column) in enumerate(zip(FEATURES, imputed.T)):
            if name == SURCHARGE:
                mean, scale = self._surcharge_scaling()
                values[:, index] = (column - mean) / scale
            elif self.transformer.categories[name]:
                categories = np.array(self.transformer.categories[name], np.float64)
                category_indices = np.searchsorted(categories, column).clip(
                    max=len(categories) - 1
                )
                indices[:, index] = self.transformer.first_slot(name) + category_indices
                values[:, index] = categories[category_indices] == column
        return Inputs(indices, values)

    def content(self) -> dict:
        """Return the transformer state and network weights, keyed by saved-models column name."""
        mean, scale = self._surcharge_scaling()
        return {
            "encoded": self.encoded,
            "fills": self._fills(),
            "surcharge_mean": mean,
            "surcharge_scale": scale,
            "categories": [
                self.transformer.categories[name] for name in CATEGORICAL_FEATURES
            ],
            **{layer: getattr(self.network, layer).tolist() for layer in LAYERS[:-1]},
            "b3": self.network.b3.item(),
        }

    def _fills(self) -> list[float]:
        # Impute zero for features that had no values in the training data.
        return [float(self.transformer.fills[name] or 0) for name in FEATURES]

    def _surcharge_scaling(self) -> tuple[float, float]:
        return (
            self.transformer.means[SURCHARGE] or 0.0,
            self.transformer.scales[SURCHARGE] or 1.0,
        )


def get_latest_model(saved_models: DataFrame) -> DurationModel:
    """Return the most recently saved model, breaking ties by highest ``model_id``."""
    row = saved_models.orderBy(F.desc("saved_at"), F.desc("model_id")).first()
    if row is None:
        raise LookupError("No model has been saved")
    return DurationModel.from_row(row)


def iter_model_batches(saved_models: DataFrame) -> Iterator[dict[int, DurationModel]]:
    """Yield all models in size-limited batches, keyed by ``model_id``. One batch can hold hundreds of models."""
    batch, parameter_count = {}, 0
    for row in saved_models.toLocalIterator():
        if parameter_count >= MAX_GROUP_PARAMETERS:
            yield batch
            batch, parameter_count = {}, 0
        batch[row.model_id] = DurationModel.from_row(row)
        parameter_count += len(batch[row.model_id].network.parameters)
    if batch:
        yield batch


def explode_parameters(saved_models: DataFrame) -> DataFrame:
    """Return one row per parameter, with its ``layer``, ``unit``, ``source`` input (-1 for bias) and ``weight``."""
    output_layer = F.transform(
        F.concat(F.array("b3"), "w3"), lambda weight: F.array(weight)
    )
    layer_matrices = F.array(
        F.concat(F.array("b1"), "w1"), F.concat(F.array("b2"), "w2"), output_layer
    )
    return (
        saved_models.select(
            "model_id", F.posexplode(layer_matrices).alias("layer", "matrix")
        )
        .select("model_id", "layer", F.posexplode("matrix").alias("source", "weights"))
        .select(
            "model_id",
            "layer",
            "source",
            F.posexplode("weights").alias("unit", "weight"),
        )
        .selectExpr(
            "model_id", "layer + 1 AS layer", "unit", "source - 1 AS source", "weight"
        )
    )
