import pickle

import numpy as np
import pytest
from pyspark.sql import Row

from cabstand.models.duration import DurationModel
from cabstand.models.network import Adam, Inputs, Network
from cabstand.models.training import MAX_SHARD_ROWS, shard_count
from tests.builders import make_saved_model
from tests.dense_model import dense_predictions

ROWS = [
    [1, 10, 20, 1, 0.3, 8, 8],
    [31, -1, 7, 2, -2.5, 23, 0],
    [1.5, 999, None, None, None, None, None],
]


@pytest.mark.parametrize("encoded", [True, False])
def test_sparse_predictions_match_dense_predictions(encoded):
    saved_model = make_saved_model(4, encoded)
    predictions = DurationModel.from_row(Row(**saved_model)).predict(
        np.array(ROWS, float)
    )
    np.testing.assert_allclose(
        predictions, dense_predictions(saved_model, ROWS), rtol=1e-12
    )


@pytest.mark.parametrize("encoded", [True, False])
def test_predictions_are_identical_across_batch_sizes(encoded):
    model = DurationModel.from_row(Row(**make_saved_model(4, encoded, b3=0.0)))
    expected = [model.predict(np.array([row], float))[0] for row in ROWS]
    for copies in (0, 1, 7, 129, 1000):
        assert (
            model.predict(np.array(ROWS * copies, float).reshape(-1, 7)).tolist()
            == expected * copies
        )


@pytest.mark.parametrize("dropout_seed", [None, 3])
def test_gradient_matches_finite_differences(dropout_seed):
    rng = np.random.default_rng(0)
    parameters = Network.untrained(9, seed=1).parameters
    parameters += rng.normal(0, 0.05, parameters.shape)
    inputs = Inputs(rng.integers(0, 9, (5, 7)), rng.normal(size=(5, 7)))
    labels = rng.normal(size=5)

    def evaluate(weights):
        dropout_rng = dropout_seed and np.random.default_rng(dropout_seed)
        return Network(weights).error_and_gradient(inputs, labels, dropout_rng)

    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (evaluate(parameters + step)[0] - evaluate(parameters - step)[0]) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(evaluate(parameters)[1], numerical_gradient, atol=1e-6)


def test_first_adam_step_size_equals_learning_rate():
    network = Network.untrained(7, seed=1)
    adam = Adam.start(network)
    gradient = np.resize([5.0, -0.5, 0.0], len(network.parameters))
    adam.update(gradient, rate=0.01)
    np.testing.assert_allclose(
        adam.network.parameters - network.parameters,
        -0.01 * np.sign(gradient),
        rtol=1e-5,
    )


def test_layers_remain_parameter_views_after_pickling():
    network = pickle.loads(pickle.dumps(Network.untrained(7, seed=1)))
    network.parameters[:] = 0
    assert len(network.parameters) == 2433 and not network.w2.any()


@pytest.mark.parametrize("rows", [1, 10**4, 10**9, 10**13])
def test_shard_count_is_at_least_two_and_bounds_shard_size(rows):
    assert shard_count(rows) >= 2 and rows / shard_count(rows) <= MAX_SHARD_ROWS
