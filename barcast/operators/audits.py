"""Audits that flag runs with unreliable results. They expect the output of `clean_runs`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import null_to_zero
from barcast.functions.times import date_ordered_window, cumulative_window
from barcast.operators.return_statistics import compute_lagged_correlations
from barcast.schemas import RUN_KEY

MIN_AUDIT_PAIRS = 30
SUSPICIOUS_CORRELATION = 0.5


def audit_lookahead_bias(runs: DataFrame, max_shift: int = 9) -> DataFrame:
    """Correlate each run's predictions with the return `shift` rows later to detect leakage.

    No leakage-free forecast of daily returns approaches `SUSPICIOUS_CORRELATION`. Shift -1 is the
    model's own input and is included for comparison only.
    """
    shifts = range(-1, max_shift + 1)
    correlations = compute_lagged_correlations(
        runs, RUN_KEY, "prediction", "ret", shifts, MIN_AUDIT_PAIRS
    )
    exceeds_threshold = null_to_zero(F.abs("correlation")) > SUSPICIOUS_CORRELATION
    return correlations.withColumn(
        "suspicious", (F.col("shift") >= 0) & exceeds_threshold
    )


def audit_degenerate_predictions(runs: DataFrame) -> DataFrame:
    """Return each run's prediction range, longest same-sign streak and `verdict`."""
    prediction = F.col("prediction")
    row_number = F.col("place")
    # A positive or negative streak starts after the last row that did not have that sign.
    last_breaks = [
        null_to_zero(
            F.max(F.when(has_sign, None).otherwise(row_number)).over(
                cumulative_window(RUN_KEY)
            )
        )
        for has_sign in (prediction > 0, prediction < 0)
    ]
    summary = (
        runs.withColumn(
            "place", F.row_number().over(date_ordered_window(RUN_KEY)).cast("long")
        )
        .withColumn("streak", row_number - F.least(*last_breaks))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(prediction).alias("scored"),
            F.min(prediction).alias("min_prediction"),
            F.max(prediction).alias("max_prediction"),
            F.max("streak").alias("longest_streak"),
        )
    )
    min_prediction = F.col("min_prediction")
    max_prediction = F.col("max_prediction")
    verdict = (
        F.when(F.col("scored") == 0, "empty")
        .when(min_prediction == max_prediction, "constant")
        .when((min_prediction >= 0) | (max_prediction <= 0), "one_sided")
        .otherwise("ok")
    )
    return summary.withColumn("verdict", verdict)
