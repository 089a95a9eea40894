"""Ridge regression on the encoded features, used as a baseline for the neural network."""

from dataclasses import asdict, dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.transformer import FeatureTransformer, feature_vectors
from cabstand.schemas import CATEGORICAL_FEATURES, LABEL
from cabstand.storage import Storage

REG_PARAM = 0.01


@dataclass(frozen=True)
class LinearDurationModel:
    """Linear model of trip duration in seconds, with an ``intercept`` and one weight per encoded feature."""

    transformer: FeatureTransformer
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        transformer: FeatureTransformer,
        reg_param: float = REG_PARAM,
    ) -> "LinearDurationModel":
        """Minimise the mean squared error plus ``reg_param`` times the sum of squared weights."""
        mean, stddev = train_df.agg(F.avg(LABEL), F.stddev_pop(LABEL)).first()
        if not stddev:
            return cls(transformer, [0.0] * transformer.width, mean or 0.0)
        # Spark ML divides regParam by the label's standard deviation. It solves the normal equations in one pass,
        # and only iterates for very wide encodings or constant columns.
        estimator = LinearRegression(
            labelCol=LABEL,
            regParam=reg_param * stddev,
            standardization=False,
            tol=1e-12,
            maxIter=1000,
        )
        model = estimator.fit(feature_vectors(train_df, transformer))
        return cls(transformer, model.coefficients.toArray().tolist(), model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearDurationModel":
        state = Storage(spark).read_json(path)
        return cls(
            FeatureTransformer(**state["transformer"]),
            state["weights"],
            state["intercept"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Storage(spark).write_json(path, asdict(self))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the seven features."""
        weights = F.expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights)})"
        )
        surcharge_term = F.zeroifnull(F.col("scaled")[0]) * self.weights[0]
        categorical_terms = (
            F.get(weights, F.get("hot_slots", index))
            for index in range(len(CATEGORICAL_FEATURES))
        )
        prediction = sum(
            map(F.zeroifnull, categorical_terms), surcharge_term + self.intercept
        )
        return self.transformer.encode(df).select(
            *df.columns, prediction.alias("prediction")
        )
