"""Fine-tuning of a saved network with full-batch Adam, which needs no seed and is independent of row order."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from cabstand.models.batches import sum_over_batches
from cabstand.models.duration import DurationModel
from cabstand.models.evaluation import compute_model_mses
from cabstand.models.network import Adam, Network
from cabstand.storage import Storage


@dataclass(frozen=True)
class StepLoss:
    """Train and test MSE after ``step`` updates; None for an empty split."""

    step: int
    train_mse: float | None
    test_mse: float | None


def fine_tune(
    model: DurationModel,
    train_df: DataFrame,
    test_df: DataFrame,
    steps: int,
    progress: str,
) -> tuple[DurationModel, list[StepLoss]]:
    """Run ``steps`` full-batch gradient updates on ``train_df``, without dropout.

    The transformer is frozen. Each update takes one pass over ``train_df`` and is checkpointed to the
    ``progress`` directory, so a later call with the same model and data resumes from there.
    """
    storage = Storage(train_df.sparkSession)
    optimiser = Adam.start(model.network)
    models = [model]
    train_losses = []
    for step in range(1, steps + 1):
        path = f"{progress}/step-{step}.json"
        checkpoint = storage.find_json(path)
        if checkpoint is None:
            checkpoint = _update(models[-1], optimiser, train_df)
            storage.write_json(path, checkpoint)
        optimiser = Adam(np.array(checkpoint["state"]), step)
        models.append(replace(model, network=Network(optimiser.state[0].copy())))
        train_losses.append(checkpoint["mse_before"])

    train_losses += compute_model_mses(train_df, models[-1:]).errors
    losses = zip(train_losses, compute_model_mses(test_df, models).errors)
    return models[-1], [
        StepLoss(step, *step_losses) for step, step_losses in enumerate(losses)
    ]


def _update(model: DurationModel, optimiser: Adam, train_df: DataFrame) -> dict:
    def compute_loss_and_gradient(
        features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        loss, gradient = model.network.error_and_gradient(
            model.inputs(features), labels
        )
        return np.concatenate([[len(labels), loss], gradient])

    sums = sum_over_batches(
        train_df, compute_loss_and_gradient, 2 + len(model.network.parameters)
    )
    row_count, total_loss = sums[:2].tolist()
    if row_count:
        optimiser.update(sums[2:] / row_count)
    return {
        "mse_before": total_loss / row_count if row_count else None,
        "state": optimiser.state.tolist(),
    }
