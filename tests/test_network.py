"""Test the forward pass, gradients and optimizer used inside a training task."""

import numpy as np
import pytest

from barcast.forecasting import descent
from barcast.forecasting.arrays import serialize_weights
from barcast.forecasting.network import Network, Architecture
from barcast.forecasting.settings import Settings
from tests.plain_lstm import reference_forecast

DEEP_SHAPE = Architecture(2, (3, 2), ((4, "softmax"), (3, "relu"), (1, "linear")))


def make_random_network(architecture: Architecture) -> Network:
    network = Network(architecture)
    network.weights[:] = np.random.default_rng(3).normal(0, 0.7, len(network.weights))
    return network


def make_learner(settings: Settings, rows: int) -> descent.Learner:
    """Build a learner whose target is -0.5 times the latest return in each window."""
    rng = np.random.default_rng(rows)
    x = rng.normal(0, 0.1, (rows, settings.lookback, 1)).astype(np.float32)
    network = Network.untrained(settings, 1, rng)
    return descent.Learner(network, settings, x, -0.5 * x[:, -1, 0].astype(float), rng)


def test_predictions_match_reference_implementation():
    network = make_random_network(DEEP_SHAPE).astype(np.float32).astype(np.float64)
    windows = np.random.default_rng(0).normal(0, 3, (20, 4, 2)).astype(np.float32)
    expected = [
        reference_forecast(serialize_weights(network), window) for window in windows
    ]
    np.testing.assert_allclose(network.predict(windows), expected, rtol=1e-12)


@pytest.mark.parametrize(
    "shape",
    [
        DEEP_SHAPE,
        Architecture(1, (2,), ((1, "sigmoid"),)),
        Architecture(1, (2, 32), ((1, "linear"),)),
    ],
)
@pytest.mark.parametrize("steps", [1, 4])
def test_gradient_matches_finite_differences(shape, steps):
    rng = np.random.default_rng(0)
    network = make_random_network(shape)
    gradient = Network(shape)
    x = rng.normal(0, 2, (steps, shape.features, 9))
    y = rng.integers(2, size=9)
    output_steps = [steps] * (len(shape.lstm_units) - 1) + [1]
    dropout_masks = [
        rng.choice([0, 1.25], (n, units, 9), p=[0.2, 0.8])
        for n, units in zip(output_steps, shape.lstm_units)
    ]

    def compute_loss(weights):
        output = Network(shape, weights).differentiate(
            x, y, 1 / 9, Network(shape), dropout_masks
        )
        return network.loss(output[0], y)

    network.differentiate(x, y, 1 / 9, gradient, dropout_masks)
    perturbations = 1e-6 * np.eye(len(network.weights))
    expected = [
        (compute_loss(network.weights + h) - compute_loss(network.weights - h)) / 2e-6
        for h in perturbations
    ]
    assert np.abs(gradient.weights).max() > 0.01
    np.testing.assert_allclose(gradient.weights, expected, atol=1e-7)


def test_weight_updates_match_adam_formulas():
    learner = make_learner(
        Settings("e", lookback=2, lstm_units=(3,), batch_size=64, epochs=5), rows=20
    )
    network = learner.network.astype(float)
    gradient = Network(learner.network.shape)
    first_moment = second_moment = 0
    for step in range(1, 6):
        network.differentiate(learner.x.transpose(1, 2, 0), learner.y, 1 / 20, gradient)
        first_moment = 0.9 * first_moment + 0.1 * gradient.weights
        second_moment = 0.999 * second_moment + 0.001 * gradient.weights**2
        step_size = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        network.weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    list(descent.train([learner]))
    np.testing.assert_allclose(learner.network.weights, network.weights, atol=1e-5)


def test_stacked_training_matches_individual_training():
    settings = Settings("e", 3, (4, 2), 0.2, ((3, "relu"), (1, "linear")), epochs=3)
    sample_counts = [3, 31, 32, 33, 100, 257]
    learners = [make_learner(settings, rows) for rows in sample_counts]
    list(descent.train(learners))
    for rows, stacked in zip(sample_counts, learners):
        *_, (standalone, _, _) = descent.train([make_learner(settings, rows)])
        np.testing.assert_array_equal(
            standalone.network.weights, stacked.network.weights
        )


@pytest.mark.parametrize("lookback", [1, 3])
@pytest.mark.parametrize("units, batch_size", [((1, 1), 1), ((3, 1), 1), ((32, 5), 8)])
def test_stacked_training_is_bit_exact_across_layer_and_batch_sizes(
    lookback, units, batch_size
):
    settings = Settings("e", lookback, units, batch_size=batch_size, epochs=2)
    learners = [make_learner(settings, rows) for rows in (9, 12, 40)]
    list(descent.train(learners))
    for stacked in learners:
        *_, (standalone, _, _) = descent.train([make_learner(settings, len(stacked.y))])
        np.testing.assert_array_equal(
            standalone.network.weights, stacked.network.weights
        )


@pytest.mark.parametrize("rate", [0.1, 0.2, 0.25, 1e-12, 1 - 1e-12])
def test_dropout_mask_matches_uniform_float_sampling(rate):
    reference_rng = np.random.default_rng(5)
    mask_rng = np.random.default_rng(5)
    for size in (1, 1, 2, 7, 8, 1001, 4096):
        keep_mask = np.empty(size, bool)
        descent._fill_keep_mask(mask_rng, rate, keep_mask)
        np.testing.assert_array_equal(
            keep_mask, reference_rng.random(size, np.float32) >= rate
        )
        np.testing.assert_array_equal(
            mask_rng.permutation(size), reference_rng.permutation(size)
        )


def test_weight_initialization():
    settings = Settings("e", lstm_units=(4,), dense_init="uniform")
    network = Network.untrained(settings, 1, np.random.default_rng(0))
    ((w, u),) = network.lstm
    assert list(w[-1]) == [0] * 4 + [1] * 4 + [0] * 8
    for gate in np.split(u, 4, axis=1):
        np.testing.assert_allclose(gate @ gate.T, np.eye(4), atol=1e-12)
    assert 0 < np.abs(network.dense[0]).max() <= 0.05


@pytest.mark.parametrize(
    "flaw",
    [
        {"lookback": 0},
        {"lstm_units": []},
        {"lstm_units": [4, None]},
        {"dense": [(2, "linear")]},
        {"dense": [None]},
        {"dense": [(1, "sigmoid")]},
        {"dropout": float("nan")},
        {"validation_split": 1.0},
        {"dense_init": "zeros"},
        {"batch_size": 0},
    ],
)
def test_rejects_invalid_settings(flaw):
    with pytest.raises(ValueError):
        Settings("e", **flaw)
