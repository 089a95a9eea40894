"""Data-parallel training of the duration network on a full table.

Each epoch shuffles the rows into shards. Every shard starts from the shared weights and streams its rows
through mini-batch Adam; weights and moments are then averaged, weighted by row count. This is model averaging
as in McMahan et al., "Communication-Efficient Learning of Deep Networks from Decentralized Data" (2017).
Shard assignment, row order and dropout are derived from the seed and the row ids, so task retries are
deterministic and the result does not depend on cluster size.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.models.batches import LabelledBatch, sum_over_partitions
from cabstand.models.duration import DurationModel
from cabstand.models.evaluation import compute_mse
from cabstand.models.network import LEARNING_RATE, Adam, Inputs, Network
from cabstand.models.transformer import FeatureTransformer
from cabstand.operators.splits import SPLIT_SEED
from cabstand.schemas import FEATURES, LABEL

log = logging.getLogger(__name__)

# Target ratio of rows per shard to shard count. More shards finish sooner, but each takes fewer optimiser steps.
# Shard count and shard size both grow with the square root of the row count, until shards reach MAX_SHARD_ROWS.
ROWS_PER_SHARD_RATIO = 1500
MAX_SHARD_ROWS = 5_000_000

# Averaging k shards divides gradient noise by sqrt(k), so the learning rate can grow by that factor. But shards
# also diverge with the square root of their step count, until their average is worse than any single shard. The
# learning rate is capped so that drift does not exceed what this many steps cause at the unscaled rate.
DRIFT_STEPS = 2000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    ``encoded`` feeds the network the one-hot encoding instead of the seven raw features.
    ``shards`` is the number of parallel tasks per epoch and defaults to :func:`shard_count`.
    The learning rate starts at twice ``learning_rate`` and decays to zero, so that an outlier label in a late
    batch cannot destabilise the weights. ``scale_rate`` scales it by shard count and shard size.
    """

    encoded: bool = True
    epochs: int = 2
    batch_size: int = 24
    learning_rate: float = LEARNING_RATE
    seed: int = SPLIT_SEED
    shards: int | None = None
    scale_rate: bool = True

    def schedule(self, row_count: int) -> tuple[int, float]:
        """Return the shard count and peak learning rate for ``row_count`` training rows."""
        num_shards = self.shards or shard_count(row_count)
        lr_scale = (
            math.sqrt(
                min(num_shards, DRIFT_STEPS * self.batch_size * num_shards / row_count)
            )
            if self.scale_rate
            else 1
        )
        return num_shards, 2 * self.learning_rate * lr_scale


@dataclass(frozen=True)
class EpochLoss:
    """An epoch's training and validation MSE in seconds squared, with its shard count and peak learning rate."""

    epoch: int
    loss: float
    validation_loss: float | None
    shards: int
    peak_rate: float


def shard_count(row_count: int) -> int:
    """Return the number of parallel tasks per epoch for ``row_count`` training rows."""
    return max(
        2,
        math.isqrt(row_count // ROWS_PER_SHARD_RATIO),
        math.ceil(row_count / MAX_SHARD_ROWS),
    )


def train_network(
    train_df: DataFrame,
    transformer: FeatureTransformer,
    settings: TrainingSettings = TrainingSettings(),
    validation: DataFrame | None = None,
) -> tuple[DurationModel, list[EpochLoss]]:
    """Fit a network to ``train_df``, which must contain ``row_id``, the seven features and the label.

    ``validation`` is used for evaluation only and never affects the weights.
    """
    input_width = transformer.width if settings.encoded else len(FEATURES)
    model = DurationModel(
        transformer, Network.untrained(input_width, settings.seed), settings.encoded
    )
    scales = _Scales.measure(train_df, model)
    if not scales.rows:
        log.warning(
            "There are no rows to train on; the network keeps its initial weights"
        )
        return model, []

    adam, history = Adam.start(model.network), []
    for epoch in range(settings.epochs):
        adam, loss = _run_epoch(train_df, model, scales, adam, settings, epoch)
        model = replace(model, network=scales.fold_into(adam.network))
        validation_loss = (
            None if validation is None else compute_mse(model.transform(validation))
        )
        history.append(
            EpochLoss(epoch + 1, loss, validation_loss, *settings.schedule(scales.rows))
        )
        log.info("%s", history[-1])
    return model, history


@dataclass(frozen=True)
class _Scales:
    """Standardisation parameters for the label and raw features, used only during training.

    Without scaling, zone ids saturate the tanh layer and labels in the thousands make convergence very slow.
    """

    rows: int
    label_mean: float
    label_scale: float
    input_means: np.ndarray | float
    input_scales: np.ndarray | float

    @classmethod
    def measure(cls, train_df: DataFrame, model: DurationModel) -> "_Scales":
        columns = [LABEL] if model.encoded else [LABEL, *FEATURES]
        moments = (F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns)))
        row_count, means, stddevs = (
            model.transformer.fill(train_df).agg(F.count("*"), *moments).first()
        )
        # Round to float32 to discard the low-order bits of each sum, which depend on the partitioning.
        means = np.array([mean or 0.0 for mean in means], np.float32).astype(np.float64)
        scales = np.array([stddev or 1.0 for stddev in stddevs], np.float32).astype(
            np.float64
        )
        input_stats = (0.0, 1.0) if model.encoded else (means[1:], scales[1:])
        return cls(row_count, means[0].item(), scales[0].item(), *input_stats)

    def apply(self, inputs: Inputs, labels: np.ndarray) -> tuple[Inputs, np.ndarray]:
        values = (inputs.values - self.input_means) / self.input_scales
        return (
            Inputs(inputs.slots, values),
            (labels - self.label_mean) / self.label_scale,
        )

    def fold_into(self, network: Network) -> Network:
        """Return an equivalent network that takes unscaled inputs and predicts seconds."""
        w1 = (network.w1.T / self.input_scales).T
        b1 = network.b1 - (w1.T * self.input_means).sum(axis=1)
        w3 = network.w3 * self.label_scale
        b3 = network.b3 * self.label_scale + self.label_mean
        return Network.from_layers(w1, b1, network.w2, network.b2, w3, b3)


def _run_epoch(
    train_df: DataFrame,
    model: DurationModel,
    scales: _Scales,
    initial_adam: Adam,
    settings: TrainingSettings,
    epoch: int,
) -> tuple[Adam, float]:
    num_shards, peak_rate = settings.schedule(scales.rows)
    rows_per_shard = scales.rows / num_shards

    def train_shard(batches: Iterator[LabelledBatch]) -> np.ndarray:
        adam = Adam(initial_adam.state.copy(), initial_adam.steps)
        network = adam.network
        dropout_rng = np.random.default_rng(
            [settings.seed, epoch, TaskContext.get().partitionId()]
        )
        row_count, squared_error = 0, 0.0
        for inputs, labels in _iter_mini_batches(
            batches, model, scales, settings.batch_size
        ):
            batch_error, gradient = network.error_and_gradient(
                inputs, labels, dropout_rng
            )
            remaining_rows = max(
                (settings.epochs - epoch) * rows_per_shard - row_count, 1
            )
            adam.update(
                gradient / len(labels),
                peak_rate * remaining_rows / (settings.epochs * rows_per_shard),
            )
            row_count = row_count + len(labels)
            squared_error = squared_error + batch_error
        return np.concatenate(
            [[squared_error, row_count * adam.steps], row_count * adam.state.ravel()]
        )

    shuffle_key = F.xxhash64(F.lit(settings.seed), F.lit(epoch), "row_id").alias("draw")
    shuffled_df = (
        train_df.select(shuffle_key, *FEATURES, LABEL)
        .repartition(num_shards, "draw")
        .sortWithinPartitions("draw")
    )
    means = (
        sum_over_partitions(shuffled_df, train_shard, 2 + initial_adam.state.size)
        / scales.rows
    )
    loss, steps = means[:2].tolist()
    return (
        Adam(means[2:].reshape(initial_adam.state.shape), steps),
        loss * scales.label_scale**2,
    )


def _iter_mini_batches(
    batches: Iterator[LabelledBatch],
    model: DurationModel,
    scales: _Scales,
    batch_size: int,
) -> Iterator[tuple[Inputs, np.ndarray]]:
    for features, labels in _rebatch_to_multiples(batches, batch_size):
        inputs, targets = scales.apply(model.inputs(features), labels)
        for start in range(0, len(targets), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield inputs.take(batch_slice), targets[batch_slice]


def _rebatch_to_multiples(
    batches: Iterator[LabelledBatch], batch_size: int
) -> Iterator[LabelledBatch]:
    """Rebatch rows so that the length of every batch except the last is a multiple of ``batch_size``."""
    features = np.empty((0, len(FEATURES)))
    labels = np.empty(0)
    for batch_features, batch_labels in batches:
        features = np.concatenate([features, batch_features])
        labels = np.concatenate([labels, batch_labels])
        split_index = len(labels) - len(labels) % batch_size
        yield features[:split_index], labels[:split_index]
        features = features[split_index:]
        labels = labels[split_index:]
    yield features, labels
