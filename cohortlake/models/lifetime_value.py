"""Customer lifetime value using the BG/NBD model of Fader, Hardie and Lee (Marketing Science, 2005).

Each customer has a constant visit rate, drawn from Gamma(r, alpha), and a probability of churning permanently after
each repeat visit, drawn from Beta(a, b).
"""

from __future__ import annotations

import logging
import logging
from collections.abc import Callable
from datetime import date
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cohortlake.operators.joins import lookup_join
from cohortlake.operators.shaping import inline_records
from cohortlake.plans.tables import Star
from cohortlake.rules import CURRENT_SOURCE, ORDER
from cohortlake.session import materialize

log = logging.getLogger(__name__)

log = logging.getLogger(__name__)

# Log odds that a repeat customer has churned since their last visit.
_CHURN_LOG_ODDS = """ln(a / (b + (repeat_visits - 1)))
    + (r + repeat_visits) * log1p((age_days - last_visit_day) / (alpha + last_visit_day))"""

# Log-space bounds on r, alpha, a and b, for cases where the likelihood has no finite maximum.
_PARAM_LOWER_BOUNDS = np.array([-14.0, -4.0, -14.0, -14.0])
_PARAM_UPPER_BOUNDS = np.array([10.0, 16.0, 10.0, 16.0])


class BetaGeoModel(NamedTuple):
    """BG/NBD model parameters; ``alpha`` is in days."""

    r: float
    alpha: float
    a: float
    b: float


def predict_clv(star: Star, cutoff_date: date, horizon_days: int = 90) -> DataFrame:
    """Return each customer's history up to ``cutoff_date``, P(alive), and expected visits and value in the horizon."""
    histories = materialize(build_visit_histories(star.sales, cutoff_date), "histories")
    model = fit(histories)
    log.info("BG/NBD up to %s: r=%.5g alpha=%.5g a=%.5g b=%.5g", cutoff_date, *model)
    return predict(histories, model, horizon_days).withColumn(
        "future_value", expr("expected_visits * avg_spend")
    )


def build_visit_histories(sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Summarize each customer in the current source system: repeat visits, days from the first visit to the last and
    to ``cutoff_date``, and average spend per visit. A visit is a day with an earned order.
    """
    orders = sales.filter(
        f"source_system = '{CURRENT_SOURCE}' and transaction_type = '{ORDER}'"
    )
    orders = orders.filter(f"earned_date <= date'{cutoff_date}'")
    return orders.groupBy("customer_id_std").agg(
        expr("int(count(distinct earned_date)) - 1 as repeat_visits"),
        expr("datediff(max(earned_date), min(earned_date)) as last_visit_day"),
        expr(f"datediff(date'{cutoff_date}', min(earned_date)) as age_days"),
        expr("double(sum(total_num)) / count(distinct earned_date) as avg_spend"),
    )


def fit(histories: DataFrame) -> BetaGeoModel:
    """Fit the model to all customers by maximum likelihood.

    Customers with identical histories are grouped, and each Spark job sums the log-likelihood for a batch of
    candidate parameters. The gamma-function terms depend only on the visit count, so they are computed from a
    histogram with at most one entry per calendar day.
    """
    patterns = materialize(
        histories.groupBy("repeat_visits", "last_visit_day", "age_days").count(),
        "patterns",
    )
    histogram = (
        patterns.groupBy("repeat_visits")
        .agg(F.sum("count"), expr("sum(count * age_days)"))
        .collect()
    )
    visits, customer_counts, age_sums = (
        np.array(histogram, dtype=float).reshape(-1, 3).T
    )
    total_customers = customer_counts.sum()
    initial_log_params = np.log(
        [1.0, (age_sums.sum() + 1) / (visits @ customer_counts + 1), 1.0, 4.0]
    )
    if not total_customers:
        return BetaGeoModel(*np.exp(initial_log_params).tolist())
    tail_counts = (
        total_customers - np.bincount(visits.astype(int), customer_counts).cumsum()
    )
    visit_index = np.arange(len(tail_counts))

    def mean_log_likelihood(log_params: np.ndarray) -> np.ndarray:
        candidates = np.exp(log_params)
        r, _, a, b = candidates.T[:, :, None]
        gamma_terms = (
            np.log((r + visit_index) * (b + visit_index) / (a + b + visit_index))
            @ tail_counts
        )
        return (
            gamma_terms + _timing_log_likelihood(patterns, candidates)
        ) / total_customers

    return BetaGeoModel(
        *np.exp(_maximize(mean_log_likelihood, initial_log_params)).tolist()
    )


def _timing_log_likelihood(patterns: DataFrame, candidates: np.ndarray) -> np.ndarray:
    records = [
        {"candidate": i, **BetaGeoModel(*params)._asdict()}
        for i, params in enumerate(candidates.tolist())
    ]
    alive_term = "-r * log1p(age_days / alpha) - repeat_visits * ln(alpha + age_days)"
    churn_term = "coalesce(greatest(odds, 0) + log1p(exp(-abs(odds))), 0)"
    log_likelihoods = (
        patterns.select(
            "*",
            inline_records(
                records, "candidate int, r double, alpha double, a double, b double"
            ),
        )
        .selectExpr("*", f"if(repeat_visits > 0, {_CHURN_LOG_ODDS}, null) as odds")
        .groupBy("candidate")
        .agg(expr(f"sum(count * ({alive_term} + {churn_term}))"))
    )
    return np.array([value for _, value in sorted(log_likelihoods.collect())])


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Maximize with a trust-region Newton method, using absolute Hessian eigenvalues to ensure an ascent direction."""
    point = np.clip(start, _PARAM_LOWER_BOUNDS, _PARAM_UPPER_BOUNDS)
    radius = 1.0
    value, gradient, hessian = _estimate_derivatives(objective, point)
    for _ in range(max_steps):
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-7)
        )
        step = (
            np.clip(
                point + step * radius / max(np.linalg.norm(step), radius),
                _PARAM_LOWER_BOUNDS,
                _PARAM_UPPER_BOUNDS,
            )
            - point
        )
        if gradient @ step < 1e-9:
            break
        trial = _estimate_derivatives(objective, point + step)
        if trial[0] > value:
            point, radius, (value, gradient, hessian) = (
                point + step,
                min(2 * radius, 4.0),
                trial,
            )
        else:
            radius = np.linalg.norm(step) / 4
    else:
        log.warning(
            "the lifetime model has not converged after %d steps; its estimates may be off",
            max_steps,
        )
    return point


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray],
    point: np.ndarray,
    step_size: float = 1e-3,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective value and its central-difference gradient and Hessian from one batch of evaluations."""
    n_params = len(point)
    axes = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    offsets = step_size * np.vstack([axes, *(axes[i] + axes[j] for i, j in pairs)])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = np.split(values[1:], 2)
    curvatures = (forward + backward - 2 * values[0]) / step_size**2
    hessian = np.diag(curvatures[:n_params])
    for (i, j), curvature in zip(pairs, curvatures[n_params:]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return values[0], (forward - backward)[:n_params] / (2 * step_size), hessian


def predict(histories: DataFrame, model: BetaGeoModel, horizon_days: int) -> DataFrame:
    """Add ``p_alive`` and the ``expected_visits`` over the next ``horizon_days``."""
    param_cols = {name: lit(value) for name, value in model._asdict().items()}
    join_keys = ["repeat_visits", "age_days"]
    forecast = _expected_visits_if_alive(
        histories.select(join_keys).distinct().withColumns(param_cols), horizon_days
    )
    return (
        lookup_join(
            histories, forecast.select(*join_keys, "visits_if_alive"), join_keys
        )
        .withColumns(param_cols)
        .withColumn(
            "p_alive",
            expr(f"if(repeat_visits = 0, 1d, 1 / (1 + exp({_CHURN_LOG_ODDS})))"),
        )
        .selectExpr(
            *histories.columns,
            "p_alive",
            "p_alive * visits_if_alive as expected_visits",
        )
    )


def _expected_visits_if_alive(histories: DataFrame, horizon_days: int) -> DataFrame:
    """Add ``visits_if_alive``: the sum over k of P(k-th visit falls in the horizon) * P(no churn before that visit).

    Without churn, the visit count is negative binomial. Unlike the paper's hypergeometric form, this series has only
    positive terms, so it avoids both overflow for frequent customers and the singularity at a = 1.
    """
    series_sql = """aggregate(
        sequence(0, int(mean + 10 * sqrt(mean * (1 + reach)) + 15 * (1 + reach))),
        struct(-shape * log1p(reach) as log_exactly, 1d as at_least, 1d as staying, 0d as visits),
        (sum, k) -> struct(
            sum.log_exactly + ln((shape + k) / (k + 1) * reach / (1 + reach)) as log_exactly,
            sum.at_least - exp(sum.log_exactly) as at_least,
            sum.staying * (b + repeat_visits + k) / (a + b + repeat_visits + k) as staying,
            sum.visits + greatest(sum.at_least - exp(sum.log_exactly), 0) * sum.staying as visits
        )
    ).visits"""
    return (
        histories.selectExpr(
            "*",
            "r + repeat_visits as shape",
            f"{horizon_days} / (alpha + age_days) as reach",
        )
        .withColumn("mean", expr("shape * reach"))
        .withColumn("visits_if_alive", expr(series_sql))
    )
