"""Experiment configuration: network architecture and training hyperparameters."""

import dataclasses
import json
import math
from collections import defaultdict

from pyspark.sql import DataFrame

ACTIVATIONS = ("linear", "relu", "softmax")
MAX_EXPERIMENTS = 10_000


@dataclasses.dataclass(frozen=True)
class Settings:
    """Configuration for one experiment. Invalid settings raise `ValueError`.

    Attributes:
        lookback: number of returns per input window.
        lstm_units: number of units in each stacked LSTM layer.
        dropout: fraction of each LSTM layer's outputs dropped during training.
        dense: units and activation of each dense layer; the last must have one unit.
        dense_init: dense weight initializer, `glorot` or `uniform` (within 0.05 of zero).
        validation_split: fraction of the training windows held out from the end for validation.
        random_state: random seed. If unset, the seed is derived from the model's keys, so a
            retried task produces the same model.
        loss: `squared` to forecast a return, or `log` with a sigmoid output for a probability.
        scale: multiplier for inputs and labels during training. Daily returns are so small that
            Adam's first steps can leave every ReLU unit of a deep network permanently dead. The
            scale is folded into the stored weights, so predictions and losses are unscaled.
    """

    experiment: str
    lookback: int = 1
    lstm_units: tuple[int, ...] = (32,)
    dropout: float = 0.0
    dense: tuple[tuple[int, str], ...] = ((1, "linear"),)
    dense_init: str = "glorot"
    batch_size: int = 32
    epochs: int = 100
    validation_split: float = 0.0
    random_state: int | None = None
    loss: str = "squared"
    scale: float = 1.0

    def __post_init__(self) -> None:
        object.__setattr__(self, "lstm_units", tuple(self.lstm_units))
        object.__setattr__(
            self, "dense", tuple(tuple(layer or (0, "")) for layer in self.dense)
        )
        if error_message := self._problem():
            raise ValueError(error_message)

    def but(self, **overrides) -> "Settings":
        """Return a copy with the given fields replaced."""
        return dataclasses.replace(self, **overrides)

    def with_epochs(self, epochs: int | None) -> "Settings":
        """Return a copy that trains for `epochs`, or these settings unchanged if it is None."""
        return self if epochs is None else self.but(epochs=epochs)

    def to_json(self) -> str:
        """Serialize the settings to JSON for storage with a model."""
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, json_str: str) -> "Settings":
        """Deserialize the output of `to_json`. Missing fields take their defaults."""
        return cls(**json.loads(json_str))

    def _problem(self) -> str | None:
        if not self.lstm_units or not self.dense:
            return "needs an LSTM layer and a dense layer"
        widths = [*self.lstm_units, *(units for units, _ in self.dense)]
        *hidden, output = [activation for _, activation in self.dense]
        allowed_outputs = ("sigmoid",) if self.loss == "log" else ACTIVATIONS
        checks = {
            "lookback must be at least 1": self.lookback >= 1,
            "a layer needs at least one unit": all(
                units and units > 0 for units in widths
            ),
            "the last layer must have one unit": widths[-1] == 1,
            "loss must be squared or log": self.loss in ("squared", "log"),
            "unknown activation": set(hidden) <= set(ACTIVATIONS)
            and output in allowed_outputs,
            "dense_init must be glorot or uniform": self.dense_init
            in ("glorot", "uniform"),
            "dropout must be at least 0 and below 1": 0 <= self.dropout < 1,
            "validation_split must be at least 0 and below 1": 0
            <= self.validation_split
            < 1,
            "batch_size and epochs must be at least 1": min(
                self.batch_size, self.epochs
            )
            >= 1,
            "scale must be positive and finite": 0 < self.scale < math.inf,
            "only a linear output can be scaled": self.scale == 1 or output == "linear",
        }
        return next((message for message, passed in checks.items() if not passed), None)


def read_settings(experiments_df: DataFrame) -> tuple[list[Settings], dict[str, str]]:
    """Return a table's valid experiments, sorted by name, and rejection reasons for the rest.

    Identical rows are deduplicated, and nulls take the field's default. The table is configuration
    that does not grow with the price data, so it is collected to the driver with a size limit.
    """
    field_names = {field.name for field in dataclasses.fields(Settings)}
    columns = [name for name in experiments_df.columns if name in field_names]
    rows = experiments_df.select(columns).distinct().take(MAX_EXPERIMENTS + 1)
    if len(rows) > MAX_EXPERIMENTS:
        raise ValueError(
            f"More than {MAX_EXPERIMENTS} different settings; run several grids"
        )
    rows_by_name = defaultdict(list)
    for row in rows:
        rows_by_name[row.experiment].append(row)
    accepted, rejected = [], {}
    for name, (row, *conflicting_rows) in sorted(rows_by_name.items()):
        if conflicting_rows:
            rejected[name] = "the name is used for different settings"
            continue
        try:
            accepted.append(
                Settings(**{k: v for k, v in row.asDict().items() if v is not None})
            )
        except ValueError as error:
            rejected[name] = str(error)
    return accepted, rejected
