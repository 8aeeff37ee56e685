"""Reference NumPy forward pass of a stored LSTM model over a single window."""

import numpy as np


def reference_forecast(model: dict, window) -> float:
    sequence = [np.atleast_1d(np.float32(step)).astype(float) for step in window]
    for layer in model["lstm"]:
        w, u, b = (np.array(layer[name], float) for name in "wub")
        h = np.zeros(len(u))
        c = np.zeros(len(u))
        outputs = []
        for x in sequence:
            i, f, g, o = np.split(x @ w + h @ u + b, 4)
            c = _hard_sigmoid(f) * c + _hard_sigmoid(i) * np.tanh(g)
            h = _hard_sigmoid(o) * np.tanh(c)
            outputs.append(h)
        sequence = outputs
    x = sequence[-1]
    for layer in model["dense"]:
        x = x @ np.array(layer["w"], float) + np.array(layer["b"], float)
        if layer["activation"] == "relu":
            x = np.maximum(x, 0)
        elif layer["activation"] == "softmax":
            x = np.exp(x) / np.exp(x).sum()
    return x.item()


def _hard_sigmoid(z: np.ndarray) -> np.ndarray:
    return np.clip(0.2 * z + 0.5, 0, 1)
