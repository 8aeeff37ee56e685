"""Conversions between a task's Arrow data and the NumPy arrays used by `Network`."""

import numpy as np
import pyarrow as pa

from barcast.forecasting.network import Network, Architecture


def windows_to_numpy(x: pa.Array) -> np.ndarray:
    """Convert an `x` column to an array of shape (sample, step, feature), with nulls as NaN."""
    if not len(x):
        return np.empty((0, 0, 0))
    values = x.flatten().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(x), len(x[0]), -1)


def predict_windows(network: Network, windows: np.ndarray) -> pa.Array:
    """Return the prediction for each window, or null if the window is incomplete."""
    is_complete = np.isfinite(windows).all(axis=(1, 2))
    predictions = np.full(len(windows), np.nan)
    predictions[is_complete] = network.predict(windows[is_complete])
    return pa.array(predictions, mask=~np.isfinite(predictions))


def deserialize_network(lstm: pa.ListScalar, dense: pa.ListScalar) -> Network:
    """Build a double-precision network from a model's `lstm` and `dense` column values."""
    head = tuple((len(layer["b"]), layer["activation"].as_py()) for layer in dense)
    network = Network(
        Architecture(len(lstm[0]["w"]), tuple(len(layer["u"]) for layer in lstm), head)
    )
    for w, layer in zip([w for w, _ in network.lstm] + network.dense, [*lstm, *dense]):
        w[:-1], w[-1] = _to_matrix(layer["w"]), layer["b"].values.to_numpy()
    for (_, u), layer in zip(network.lstm, lstm):
        u[:] = _to_matrix(layer["u"])
    return network


def serialize_weights(network: Network) -> dict[str, list[dict]]:
    """Serialize the network's weights to float32 values for the `lstm` and `dense` columns."""
    network_f32 = network.astype(np.float32)
    return {
        "lstm": [
            {"w": list(w[:-1]), "u": list(u), "b": w[-1]} for w, u in network_f32.lstm
        ],
        "dense": [
            {"w": list(w[:-1]), "b": w[-1], "activation": activation}
            for w, activation in zip(network_f32.dense, network_f32.activations)
        ],
    }


def _to_matrix(rows: pa.ListScalar) -> np.ndarray:
    return rows.values.flatten().to_numpy().reshape(len(rows), -1)
