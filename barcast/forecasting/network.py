"""NumPy forward and backward passes for a forecaster: stacked LSTM layers, then dense layers.

The LSTM cell follows Hochreiter and Schmidhuber (1997), with the forget gate of Gers et al. (2000).
Gates i, f, o use the hard sigmoid clip(0.2z + 0.5, 0, 1) and the candidate g uses tanh. Weights
are stored in the order i, f, g, o.

Activations have shape (step, unit, sample), and a layer's bias is the last row of its input
weights. A stack of networks has an extra axis between step and unit.
"""

from typing import NamedTuple

import numpy as np

from barcast.forecasting.settings import Settings

HARD_SIGMOID_SLOPE = 0.2
UNIFORM_INIT_LIMIT = 0.05
# Approximate number of one layer's activations that fit in a core's cache along with their gates.
CACHED_ACTIVATIONS = 32_768
# Skipping a gate changes BLAS rounding for the others unless the unit count is a multiple of this.
_SIMD_ALIGNMENT = 32


class Architecture(NamedTuple):
    """Features per step, units of each LSTM layer, and units and activation of each dense layer."""

    features: int
    lstm_units: tuple[int, ...]
    dense: tuple[tuple[int, str], ...]

    def matrices(self) -> list[tuple[int, int]]:
        """Return the shapes of all input weight matrices, followed by the recurrent ones."""
        dense_units = [units for units, _ in self.dense]
        input_dims = [self.features, *self.lstm_units, *dense_units]
        output_dims = [4 * units for units in self.lstm_units] + dense_units
        recurrent_shapes = [(units, 4 * units) for units in self.lstm_units]
        return [
            (rows + 1, cols) for rows, cols in zip(input_dims, output_dims)
        ] + recurrent_shapes


class Network:
    """A forecaster, or a stack of them, whose layers are views into the flat `weights` vector."""

    def __init__(self, architecture: Architecture, weights: np.ndarray | None = None):
        shapes = architecture.matrices()
        end_offsets = np.cumsum([rows * cols for rows, cols in shapes])
        self.shape = architecture
        self.weights = np.zeros(end_offsets[-1]) if weights is None else weights
        parts = np.split(self.weights, end_offsets[:-1], axis=-1)
        views = [
            part.reshape(part.shape[:-1] + shape) for part, shape in zip(parts, shapes)
        ]
        num_lstm_layers = len(architecture.lstm_units)
        self.lstm = list(zip(views[:num_lstm_layers], views[-num_lstm_layers:]))
        self.dense = views[num_lstm_layers:-num_lstm_layers]
        self.activations = [activation for _, activation in architecture.dense]

    @classmethod
    def untrained(
        cls, settings: Settings, num_features: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize with Glorot input weights, orthogonal recurrent weights and forget bias 1."""
        network = cls(Architecture(num_features, settings.lstm_units, settings.dense))
        for w, u in network.lstm:
            units = len(u)
            limit = np.sqrt(6 / (len(w) - 1 + units))
            w[:-1] = rng.uniform(-limit, limit, w[:-1].shape)
            w[-1, units : 2 * units] = 1
            q, r = np.linalg.qr(rng.standard_normal((4, units, units)))
            u[:] = np.hstack(q * np.sign(r.diagonal(axis1=1, axis2=2))[:, None])
        for w in network.dense:
            glorot_limit = np.sqrt(6 / sum(w[:-1].shape))
            limit = (
                UNIFORM_INIT_LIMIT if settings.dense_init == "uniform" else glorot_limit
            )
            w[:-1] = rng.uniform(-limit, limit, w[:-1].shape)
        return network

    def astype(self, dtype: type) -> "Network":
        """Return a copy with the weights cast to `dtype`."""
        return Network(self.shape, self.weights.astype(dtype))

    def rescaled(self, factor: float) -> "Network":
        """Return a copy that computes `f(factor * x) / factor`, where `f` is the linear output."""
        scaled = self.astype(np.float64)
        scaled.lstm[0][0][:-1] *= factor
        scaled.dense[-1] /= factor
        return scaled

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return a prediction for each window in `x`, which has shape (sample, step, feature)."""
        return _activate(self.dense[-1].T @ self.last_inputs(x), self.activations[-1])[
            0
        ]

    def last_inputs(self, x: np.ndarray) -> np.ndarray:
        """Return the output layer's inputs: one column per window, with a final row of ones."""
        chunk_size = max(
            32, CACHED_ACTIVATIONS // (x.shape[1] * max(self.shape.lstm_units))
        )
        chunks = np.split(
            x.transpose(1, 2, 0), range(chunk_size, len(x), chunk_size), axis=-1
        )
        return np.hstack([self._forward(chunk)[-1][0] for chunk in chunks])

    def loss(self, y_pred: np.ndarray, y: np.ndarray) -> float:
        """Return the mean log loss for a sigmoid output, otherwise the mean squared error."""
        if self.activations[-1] == "sigmoid":
            return float(-np.log(np.where(y > 0, y_pred, 1 - y_pred).clip(1e-7)).mean())
        return float(np.mean((y_pred - y) ** 2))

    def differentiate(
        self,
        x: np.ndarray,
        y: np.ndarray,
        sample_weight: np.ndarray,
        gradient: "Network",
        dropout_masks: list[np.ndarray] | None = None,
    ) -> np.ndarray:
        """Backpropagate the loss, weighted by `sample_weight`, and write the result to `gradient`.

        `dropout_masks` holds a multiplier for every output that an LSTM layer passes to the next
        layer. Returns the predictions.
        """
        tape = self._forward(x, dropout_masks)
        y_pred = tape[-1][1]
        # For a sigmoid with log loss, this is already the gradient w.r.t. the pre-activation.
        grad = (
            (y_pred - y)
            * sample_weight
            * (1 if self.activations[-1] == "sigmoid" else 2)
        )
        for layer in reversed(range(len(self.dense))):
            inputs, outputs = tape.pop()
            if self.activations[layer] == "relu":
                grad *= outputs > 0
            elif self.activations[layer] == "softmax":
                grad = outputs * (grad - (grad * outputs).sum(axis=-2, keepdims=True))
            np.matmul(inputs, grad.mT, out=gradient.dense[layer])
            grad = self.dense[layer][..., :-1, :] @ grad
        grad = grad[None]
        for layer in reversed(range(len(self.lstm))):
            if dropout_masks:
                grad *= dropout_masks[layer]
            grad = tape.pop().backward(grad, gradient.lstm[layer], hand_down=layer > 0)
        return y_pred

    def _forward(
        self, x: np.ndarray, dropout_masks: list[np.ndarray] | None = None
    ) -> list:
        """Return each layer's inputs and activations; the last entry ends with the predictions."""
        tape = []
        inputs = _append_bias_input(x, self.weights.dtype)
        for layer, (w, u) in enumerate(self.lstm):
            tape.append(_LstmForwardPass(w, u, inputs))
            x = tape[-1].hidden if layer + 1 < len(self.lstm) else tape[-1].hidden[-1:]
            inputs = _append_bias_input(
                x, w.dtype, dropout_masks[layer] if dropout_masks else None
            )
        for layer, (w, activation) in enumerate(zip(self.dense, self.activations)):
            if layer:
                inputs = _append_bias_input(x[None], w.dtype)
            x = _activate(w.mT @ inputs[0], activation)
            tape.append((inputs[0], x))
        return tape


class _LstmForwardPass:
    """One LSTM layer's forward pass over a batch: `hidden` outputs and state for backpropagation.

    A single-step window has no previous cell state, so the forget gate is skipped if the unit
    count is a multiple of `_SIMD_ALIGNMENT`.
    """

    def __init__(self, w: np.ndarray, u: np.ndarray, inputs: np.ndarray):
        units = u.shape[-2]
        self.forgets = len(inputs) > 1 or units % _SIMD_ALIGNMENT > 0
        if not self.forgets:
            w = np.concatenate([w[..., :units], w[..., 2 * units :]], axis=-1)
        self.w, self.u, self.inputs = w, u, inputs
        self.sums = _apply_weights(w.mT, inputs)
        self.gates = _reshape_by_gate(self.sums, units)
        self.candidate, self.cell, self.hidden = (
            np.empty_like(self.gates[:, 0]) for _ in range(3)
        )
        self.squashed = self.cell if len(inputs) == 1 else np.empty_like(self.cell)
        self.clipped = {}
        for t, gates in enumerate(self.gates):
            if t:
                self.sums[t] += _apply_weights(u.mT, self.hidden[t - 1 : t])[0]
            candidate = np.tanh(gates[-2], out=self.candidate[t])
            sigmoid_gates = gates if self.forgets else gates[::2]
            sigmoid_gates *= HARD_SIGMOID_SLOPE
            sigmoid_gates += 0.5
            if (
                not 0
                < sigmoid_gates.min(initial=0.5)
                <= sigmoid_gates.max(initial=0.5)
                < 1
            ):
                sigmoid_gates.clip(0, 1, out=sigmoid_gates)
                self.clipped[t] = (gates == 0) | (gates == 1)
                self.clipped[t][-2] = False
            cell = np.multiply(gates[0], candidate, out=self.cell[t])
            if t:
                cell += gates[1] * self.cell[t - 1]
            np.multiply(
                gates[-1], np.tanh(cell, out=self.squashed[t]), out=self.hidden[t]
            )

    def backward(
        self,
        grad_output: np.ndarray,
        weight_grads: tuple[np.ndarray, np.ndarray],
        hand_down: bool,
    ) -> np.ndarray | None:
        """Fill `weight_grads` and, if `hand_down` is set, return the gradient w.r.t. the inputs.

        `grad_output` is the gradient w.r.t. the last output, or all outputs. Each gate is
        overwritten with its pre-activation gradient, so this can be called only once per pass.
        """
        self._slopes_of_sums(grad_output)
        grad_w, grad_u = weight_grads
        if self.forgets:
            self.gates[0, 1] = 0
            grad_z = _flatten_steps(self.sums).mT
            np.matmul(_flatten_steps(self.inputs), grad_z, out=grad_w)
            if len(self.sums) > 1:
                grad_z_next = grad_z[..., self.sums.shape[-1] :, :]
                np.matmul(_flatten_steps(self.hidden[:-1]), grad_z_next, out=grad_u)
        else:
            units = self.u.shape[-2]
            grad_igo = self.inputs[0] @ self.sums[0].mT
            grad_w[..., :units], grad_w[..., 2 * units :] = (
                grad_igo[..., :units],
                grad_igo[..., units:],
            )
            grad_w[..., units : 2 * units] = 0
        return _apply_weights(self.w[..., :-1, :], self.sums) if hand_down else None

    def _slopes_of_sums(self, grad_output: np.ndarray) -> None:
        i = self.gates[:, 0]
        g = self.gates[:, -2]
        o = self.gates[:, -1]
        _gated_tanh_derivative(self.candidate, i, out=g)
        np.multiply(self.candidate, HARD_SIGMOID_SLOPE, out=i)
        grad_cells = _gated_tanh_derivative(self.squashed, o, out=self.candidate)
        np.multiply(self.squashed, HARD_SIGMOID_SLOPE, out=o)
        grad_hidden = grad_output[-1]
        grad_from_next_step = None
        for t in reversed(range(len(self.sums))):
            grad_gates = self.gates[t]
            grad_cell = grad_cells[t]
            grad_cell *= grad_hidden
            if grad_from_next_step is not None:
                grad_cell += grad_from_next_step
            if t:
                grad_from_next_step = grad_cell * grad_gates[1]
                np.multiply(self.cell[t - 1], HARD_SIGMOID_SLOPE, out=grad_gates[1])
            grad_cell_gates = grad_gates[:-1]
            grad_output_gate = grad_gates[-1]
            grad_cell_gates *= grad_cell
            grad_output_gate *= grad_hidden
            if t in self.clipped:
                np.copyto(grad_gates, 0, where=self.clipped[t])
            if t:
                grad_hidden = np.matmul(self.u, self.sums[t], out=grad_cell)
                if len(grad_output) > 1:
                    grad_hidden += grad_output[t - 1]


def _apply_weights(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute `w @ x`, laid out so that each gate is contiguous in memory across a whole stack."""
    num_steps, *stack_dims, _, num_samples = x.shape
    if num_samples == 1:
        # A single sample would be a strided vector, whose sums round differently in a stack.
        return w @ x
    product = np.empty((num_steps, w.shape[-2], *stack_dims, num_samples), w.dtype)
    return np.matmul(w, x, out=product.swapaxes(1, -2))


def _gated_tanh_derivative(
    tanh_z: np.ndarray, gate: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute the derivative of `gate * tanh(z)` with respect to z, given `tanh_z`."""
    np.subtract(1, np.multiply(tanh_z, tanh_z, out=out), out=out)
    return np.multiply(out, gate, out=out)


def _reshape_by_gate(preactivations: np.ndarray, units: int) -> np.ndarray:
    """Return a view with a gate axis after the step axis."""
    *leading_dims, num_rows, num_samples = preactivations.shape
    return preactivations.reshape(
        *leading_dims, num_rows // units, units, num_samples
    ).swapaxes(1, -3)


def _flatten_steps(x: np.ndarray) -> np.ndarray:
    """Merge the step axis into the sample axis, so that a single matmul sums over both."""
    # Copy each unit's samples as one opaque item, which is much faster than an elementwise copy.
    rows = x.view(f"V{x.shape[-1] * x.itemsize}")
    return rows.swapaxes(0, -1).copy().view(x.dtype)[0]


def _activate(z: np.ndarray, activation: str) -> np.ndarray:
    if activation == "relu":
        return np.maximum(z, 0)
    if activation == "sigmoid":
        return 0.5 + 0.5 * np.tanh(0.5 * z)
    if activation == "softmax":
        exp_z = np.exp(z - z.max(axis=-2, keepdims=True))
        return exp_z / exp_z.sum(axis=-2, keepdims=True)
    return z


def _append_bias_input(
    x: np.ndarray, dtype: np.dtype, dropout_mask: np.ndarray | None = None
) -> np.ndarray:
    *leading_dims, units, num_samples = x.shape
    with_bias = np.empty((*leading_dims, units + 1, num_samples), dtype)
    if dropout_mask is None:
        with_bias[..., :-1, :] = x
    else:
        np.multiply(x, dropout_mask, out=with_bias[..., :-1, :])
    with_bias[..., -1, :] = 1
    return with_bias
