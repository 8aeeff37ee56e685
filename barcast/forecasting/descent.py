"""Mini-batch Adam (Kingma and Ba, 2015) with inverted dropout, for all the fits in a task.

For small networks, NumPy call overhead dominates each step. Fits with the same architecture are
therefore stacked and updated together. Each has its own samples, RNG and Adam moments, so its final
weights are the same as if it were trained alone.
"""

import dataclasses
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, pairwise

import numpy as np

from barcast.forecasting.network import CACHED_ACTIVATIONS, Network, Architecture
from barcast.forecasting.settings import Settings

# Adam hyperparameters: step size, moment decay rates, and epsilon for numerical stability.
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-8
# With this many activations and weights per stack, call overhead is negligible.
_VALUES_PER_STACK = 1 << 17


@dataclasses.dataclass
class Learner:
    """A network with its training windows `x` of shape (sample, step, feature) and labels `y`."""

    network: Network
    settings: Settings
    x: np.ndarray
    y: np.ndarray
    rng: np.random.Generator

    @property
    def batch_width(self) -> int:
        """The batch size, capped at the next power of two above the sample count."""
        return min(self.settings.batch_size, 1 << len(self.y).bit_length())

    @property
    def batches(self) -> int:
        """The number of batches per epoch, including a final partial batch."""
        return math.ceil(len(self.y) / self.batch_width)

    def shuffled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and labels in a new random order."""
        order = self.rng.permutation(len(self.y))
        return self.x.take(order, axis=0), self.y.take(order)


EpochResult = tuple[Learner, np.ndarray, np.ndarray]


def train(learners: Sequence[Learner]) -> Iterator[EpochResult]:
    """Train all learners, yielding `(learner, outputs, labels)` for each after every epoch."""
    _raise_malloc_trim_threshold()
    groups = {}
    for learner in sorted(learners, key=lambda item: -len(item.y)):
        group_key = (
            learner.settings,
            learner.network.shape,
            learner.x.shape[1],
            learner.batch_width,
        )
        groups.setdefault(group_key, []).append(learner)
    for (_, architecture, num_steps, batch_width), group in groups.items():
        num_stacks = math.ceil(
            len(group) / choose_stack_size(architecture, num_steps, batch_width)
        )
        for stack in batched(group, math.ceil(len(group) / num_stacks)):
            yield from _train_stack(stack)


def choose_stack_size(
    architecture: Architecture, num_steps: int, batch_width: int
) -> int:
    """Return how many networks of this architecture to stack to amortize call overhead."""
    num_activations = num_steps * max(architecture.lstm_units) * batch_width
    return max(
        1,
        _VALUES_PER_STACK
        // (num_activations + sum(map(math.prod, architecture.matrices()))),
    )


def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large block to avoid page faults when each batch reallocates its arrays.

    glibc retains freed memory up to twice the size of the largest block freed so far.
    """
    np.empty(16 << 20, np.uint8)


def _train_stack(learners: Sequence[Learner]) -> Iterator[EpochResult]:
    """Train a stack of learners sorted longest first, so the active ones always form a prefix."""
    longest = learners[0]
    architecture = learners[0].network.shape
    # Per-learner state: weights, gradients, and Adam's first and second moments.
    state = np.zeros((4, len(learners), len(longest.network.weights)), np.float32)
    for learner, weights in zip(learners, state[0]):
        weights[:] = learner.network.weights
        learner.network = Network(architecture, weights)
    batch_counts = np.array([learner.batches for learner in learners])
    active_counts = [
        int((batch_counts > batch).sum()) for batch in range(longest.batches)
    ]
    stacks = {
        n: (Network(architecture, state[0, :n]), Network(architecture, state[1, :n]))
        for n in set(active_counts)
    }
    sample_mask = _to_padded_batches(
        longest, [np.ones((len(learner.y), 1)) for learner in learners]
    )
    sample_weights = sample_mask / sample_mask.sum(axis=-1, keepdims=True).clip(1)
    outputs = np.zeros_like(sample_weights)
    # The recurrent weights are stored last, and single-step windows never use them.
    num_unused = (
        sum(u.size for _, u in longest.network.lstm) if longest.x.shape[1] == 1 else 0
    )
    trainable_state = state[..., : state.shape[-1] - num_unused]

    for epoch in range(longest.settings.epochs):
        windows, labels = zip(*[learner.shuffled() for learner in learners])
        x = _to_padded_batches(longest, windows).swapaxes(1, 2)
        y = _to_padded_batches(
            longest, [learner_labels[:, None] for learner_labels in labels]
        )
        rates = _bias_corrected_learning_rates(
            epoch * batch_counts + np.arange(1, longest.batches + 1)[:, None]
        )
        for batch, (n, dropout) in enumerate(
            zip(active_counts, _generate_dropout_masks(learners, active_counts))
        ):
            network, gradient = stacks[n]
            batch_data = x[batch, :, :n], y[batch, :n], sample_weights[batch, :n]
            outputs[batch, :n] = network.differentiate(*batch_data, gradient, dropout)
            _adam_step(*trainable_state[:, :n], rates[batch, :n, None])
        for learner, learner_outputs, learner_labels in zip(
            learners, outputs.swapaxes(0, 1), labels
        ):
            yield learner, learner_outputs.ravel()[
                : len(learner_labels)
            ], learner_labels


def _to_padded_batches(longest: Learner, arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Zero-pad and stack per-learner (sample, ...) arrays into (batch, learner, ..., sample)."""
    num_batches = longest.batches
    width = longest.batch_width
    inner_shape = arrays[0].shape[1:]
    padded = np.zeros((len(arrays), num_batches * width, *inner_shape), np.float32)
    for row, array in zip(padded, arrays):
        row[: len(array)] = array
    return np.moveaxis(
        padded.reshape(len(arrays), num_batches, width, *inner_shape), (1, 2), (0, -1)
    )


def _generate_dropout_masks(
    learners: Sequence[Learner], active_counts: Sequence[int]
) -> Iterator[list[np.ndarray] | None]:
    """Yield each batch's scaled per-layer masks for its active learners (None without dropout)."""
    first = learners[0]
    rate = first.settings.dropout
    width = first.batch_width
    if not rate:
        yield from [None] * len(active_counts)
        return
    *lower_units, top_units = first.network.shape.lstm_units
    shapes = [(first.x.shape[1], units, width) for units in lower_units] + [
        (1, top_units, width)
    ]
    offsets = list(accumulate(map(math.prod, shapes), initial=0))
    # For small networks, generate the masks for many batches at once.
    batches_per_draw = max(1, CACHED_ACTIVATIONS // offsets[-1])
    keep_masks = np.empty((len(learners), batches_per_draw * offsets[-1]), bool)
    for batch, n in enumerate(active_counts):
        if not batch % batches_per_draw:
            for learner, keep_mask in zip(learners[:n], keep_masks):
                _fill_keep_mask(
                    learner.rng,
                    rate,
                    keep_mask[: (learner.batches - batch) * offsets[-1]],
                )
        masks = keep_masks.reshape(len(learners), batches_per_draw, -1)[
            :n, batch % batches_per_draw
        ].astype(np.float32)
        masks *= np.float32(1 / (1 - rate))
        yield [
            masks[:, start:end].reshape(n, *shape).swapaxes(0, 1)
            for (start, end), shape in zip(pairwise(offsets), shapes)
        ]


def _fill_keep_mask(rng: np.random.Generator, rate: float, mask: np.ndarray) -> None:
    """Fill `mask` with `rng.random(len(mask), np.float32) >= rate`, without creating the floats.

    Each float32 comes from the top 24 bits of one half of a random 64-bit word, so the raw bits can
    be compared directly. An unpaired half-word at either end falls back to `rng.random`.
    """
    start = rng.bit_generator.state["has_uint32"]
    num_words, remainder = divmod(len(mask) - start, 2)
    if start:
        mask[0] = rng.random(dtype=np.float32) >= np.float32(rate)
    half_words = rng.bit_generator.random_raw(num_words).view(np.uint32)
    threshold = math.ceil(np.float32(rate) * 2**24) << 8
    np.greater_equal(half_words, threshold, out=mask[start : start + len(half_words)])
    if remainder:
        mask[-1] = rng.random(dtype=np.float32) >= np.float32(rate)


def _bias_corrected_learning_rates(update_steps: np.ndarray) -> np.ndarray:
    """Return the learning rate for each step, bias-corrected for the zero-initialized moments."""
    correction = np.sqrt(1 - ADAM_BETA2**update_steps) / (1 - ADAM_BETA1**update_steps)
    return (LEARNING_RATE * correction).astype(np.float32)


def _adam_step(
    weights: np.ndarray,
    gradients: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    rate: np.ndarray,
) -> None:
    step = gradients * (1 - ADAM_BETA1)
    first_moment *= ADAM_BETA1
    first_moment += step
    second_moment *= ADAM_BETA2
    second_moment += np.multiply(
        np.square(gradients, out=step), 1 - ADAM_BETA2, out=step
    )
    np.divide(
        first_moment,
        np.add(np.sqrt(second_moment, out=step), EPSILON, out=step),
        out=step,
    )
    step *= rate
    weights -= step
