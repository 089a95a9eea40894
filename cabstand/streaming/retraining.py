"""Retrain the duration model as extracts arrive, and promote the versions that pass evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.jobs.datasets import Dataset
from cabstand.jobs.extracts import staged_extracts
from cabstand.jobs.registry import DURATION_GROUP, meets_mse_threshold
from cabstand.models.duration import DurationModel
from cabstand.models.evaluation import mean_predictor_mse, compute_model_mses
from cabstand.models.training import TrainingSettings, train_network
from cabstand.operators.catalogue import APPROVED, get_latest_approved_packages
from cabstand.operators.training_rows import build_labelled_dataset, training_table
from cabstand.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TRAINING_ROWS,
    build_schema,
)
from cabstand.session import cached, create_small_dataframe
from cabstand.sinks.catalogue import Catalogue, ModelStore
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.results import write_result
from cabstand.sources.file_kinds import EXTRACT_FILES
from cabstand.sources.lines import FileLines
from cabstand.sources.tables import digest, read_or_empty
from cabstand.streaming.feed import Feed

TRAINING_TABLE = build_schema(TRAINING_ROWS, file_path=STRING, extract_date=DATE)

RETRAINING_LOG = build_schema(
    batch=LONG,
    model_id=LONG,
    train_rows=LONG,
    test_rows=LONG,
    mse=DOUBLE,
    mean_predictor_mse=DOUBLE,
    serving_mse=DOUBLE,
    promoted=BOOLEAN,
    model_group=STRING,
    version=LONG,
    package_id=LONG,
)


def follow_extracts_and_retrain(
    spark: SparkSession,
    feed: Feed,
    catalogue: str,
    models: str,
    output: str,
    group: str = DURATION_GROUP,
    settings: TrainingSettings = TrainingSettings(),
    min_growth: float = 0.1,
) -> StreamingQuery:
    """Load new extract files into the training table, retrain on the full table, and register passing models.

    Retraining is skipped until the labelled row count has changed by the fraction ``min_growth`` since the last
    training run, which bounds total training cost to a constant multiple of the latest run. With 0, every batch
    with valid rows triggers retraining.

    A model passes if its test MSE is no worse than both the mean-label baseline and the model currently serving
    ``group``. The train/test split is stable, so test rows never leak into any version's training set.
    ``output`` receives ``training_rows``, the ``quarantine`` and a ``log`` of every promotion decision.
    """
    feed.claim(spark, output)
    table = DatedTable(spark, f"{output}/training_rows", TRAINING_TABLE, "extract_date")
    promoter = _ModelPromoter(
        Catalogue(spark, catalogue), ModelStore(spark, models), group
    )

    def should_retrain(batch_id: int) -> bool:
        last_run = (
            read_retraining_log(spark, output)
            .filter(F.col("batch") < batch_id)
            .orderBy(F.desc("batch"))
            .first()
        )
        last_count = last_run.train_rows + last_run.test_rows if last_run else 0
        return (
            not last_count
            or abs(build_labelled_dataset(table.read()).count() - last_count)
            >= min_growth * last_count
        )

    def retrain(files: FileLines, batch_id: int) -> None:
        with staged_extracts(files, output) as staged:
            valid_extracts = staged.good.table
            table.reload_files(
                training_table(valid_extracts.read()),
                EXTRACT_FILES.with_file_date(files.paths),
            )
            if not (valid_extracts.stored_dates() and should_retrain(batch_id)):
                return
        with cached(build_labelled_dataset(table.read())) as labelled_df:
            dataset = Dataset(labelled_df)
            model, _ = train_network(dataset.train, dataset.transformer(), settings)
            decision = promoter.consider(
                model, dataset, digest(feed.progress, batch_id)
            )
        write_result(
            create_small_dataframe(spark, [decision], RETRAINING_LOG).drop("batch"),
            output,
            f"log/batch={batch_id}",
        )

    return feed.start_on_files(spark, EXTRACT_FILES, retrain)


def read_retraining_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per retrained model, with its error metrics, ``promoted`` flag and registered version."""
    return read_or_empty(spark, f"{output}/log", RETRAINING_LOG)


@dataclass(frozen=True)
class _ModelPromoter:
    catalogue: Catalogue
    models: ModelStore
    group: str

    def consider(
        self, model: DurationModel, dataset: Dataset, registration_id: str
    ) -> dict:
        """Evaluate ``model``, register it if it passes, and return the decision as a log record."""
        serving_model = self._serving_model(registration_id)
        test_count, mses = compute_model_mses(
            dataset.test, [model, serving_model] if serving_model else [model]
        )
        mse = mses[0]
        serving_mse = mses[1] if serving_model else None
        baseline_mse = mean_predictor_mse(dataset.rows)
        if meets_mse_threshold(mse, baseline_mse) and (
            not serving_model or meets_mse_threshold(mse, serving_mse)
        ):
            # Save the model first so that an approved package never references a missing model.
            self.models.add(model.to_table(self.models.spark))
            self.catalogue.register(
                [(model.model_id, mse)], self.group, APPROVED, registration_id
            )
        package = (
            self.catalogue.registered_by(registration_id)
            .select("version", "package_id")
            .first()
        )
        return {
            "model_id": model.model_id,
            "train_rows": dataset.train.count(),
            "test_rows": test_count,
            "mse": mse,
            "mean_predictor_mse": baseline_mse,
            "serving_mse": serving_mse,
            "promoted": package is not None,
            "model_group": self.group,
            **(package.asDict() if package else {}),
        }

    def _serving_model(self, registration_id: str) -> DurationModel | None:
        """Return the serving model, excluding this registration so that a replay compares against the same model."""
        is_prior_package = (F.col("model_group") == self.group) & ~F.col(
            "registration"
        ).eqNullSafe(registration_id)
        package = get_latest_approved_packages(
            self.catalogue.read().filter(is_prior_package)
        )
        row = self.models.read().join(package, "model_id", "left_semi").first()
        return DurationModel.from_row(row) if row else None
