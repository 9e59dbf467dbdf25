"""Predict who will be missing from the next snapshot, by logistic regression on post, active flag and funding."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from tallyhouse.plans.personnel.history import deduplicate_snapshots, is_in_next_run
from tallyhouse.plans.personnel.runs import RunCalendar

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("officer_type", "active_flag", "project_code")
FEATURES = (
    *(f"officer_type <=> {officer_type}" for officer_type in range(1, 7)),
    "active_flag <=> 'N'",
    "project_code IS NOT NULL",
)
_TOLERANCE, _MOST_STEPS = 1e-10, 10_000


def score_leaver_risk(
    people: DataFrame, runs: RunCalendar, l2_penalty: float = 0.00005
) -> DataFrame:
    """Score everyone in the latest run. ``risk`` is null unless the training data has both leavers and stayers.

    The model minimises mean log loss plus ``l2_penalty`` times the sum of squared weights.
    """
    latest_snapshot = deduplicate_snapshots(people, runs.newest(), _FEATURE_COLUMNS)
    outcome_counts = count_outcomes_by_features(people, runs).collect()
    example_counts = np.array([row.examples for row in outcome_counts], dtype=float)
    leaver_counts = np.array([row.leavers for row in outcome_counts], dtype=float)
    if not 0 < leaver_counts.sum() < example_counts.sum():
        return latest_snapshot.selectExpr(
            "officer_code", "CAST(NULL AS double) AS risk"
        )

    features = np.array([row.features for row in outcome_counts], dtype=float)
    intercept, *weights = fit_logistic(
        features, example_counts, leaver_counts, l2_penalty
    ).tolist()
    terms = (
        f"IF({feature}, {weight:.17e}, 0)"
        for feature, weight in zip(FEATURES, weights, strict=True)
    )
    log_odds = " + ".join([f"{intercept:.17e}", *terms])
    return latest_snapshot.selectExpr(
        "officer_code", f"1 / (1 + exp(-({log_odds}))) AS risk"
    )


def count_outcomes_by_features(people: DataFrame, runs: RunCalendar) -> DataFrame:
    """Count ``examples`` and ``leavers`` for each combination of ``features``.

    These counts are sufficient statistics for the loss, and there are at most 28 combinations. Training therefore
    needs only one pass over the snapshots instead of one per optimiser iteration.
    """
    return (
        deduplicate_snapshots(people, runs, _FEATURE_COLUMNS)
        .withColumn("has_left", ~is_in_next_run(runs))
        .filter(runs.next_day("snapshot_date").isNotNull())
        .groupBy(expr(f"array({', '.join(FEATURES)}) AS features"))
        .agg(count("*").alias("examples"), count_if("has_left").alias("leavers"))
    )


def fit_logistic(
    features: np.ndarray, trials: np.ndarray, events: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit grouped outcomes with damped Newton steps and return the unpenalised intercept followed by the weights."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = 2 * l2_penalty * np.r_[0, np.ones(features.shape[1])]
    sample_weight = trials / trials.sum()
    event_rate = events / trials
    weights = np.zeros(design.shape[1])
    for _ in range(_MOST_STEPS):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_weight * (predicted - event_rate)) + ridge * weights
        )
        hessian = (
            design.T * (sample_weight * predicted * (1 - predicted))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        # Cap the change in log odds at 1, where the quadratic approximation holds and the loss decreases.
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    else:
        log.warning("the leaver model has not converged after %d steps", _MOST_STEPS)
    return weights
