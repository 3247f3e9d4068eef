"""Predict which active customers will go dormant, and backtest the predictions against actual outcomes."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, lit

from cohortlake.plans.calendar import (
    MONTHLY,
    day_range_predicate,
    parse_label,
    period_start,
    shift_label,
)
from cohortlake.plans.tables import Star
from cohortlake.reports.cohorts import DORMANT_MONTHS
from cohortlake.reports.measures import IS_PURCHASE
from cohortlake.reports.rfm import build_rfm_snapshots
from cohortlake.rules import CURRENT_SOURCE, SUBSCRIPTION
from cohortlake.session import materialize

log = logging.getLogger(__name__)

# Sales columns needed to build the labelled examples.
SALES_COLUMNS = (
    "source_system",
    "transaction_type",
    "customer_id_std",
    "order_id_std",
    "total_num",
    "earned_date",
    "order_cohort_month",
)

# Per-customer aggregates over the lookback window, in addition to the RFM metrics.
_HISTORY_AGGREGATES = (
    "max(days_ago) as tenure",
    "count_if(days_ago < 90) as recent_purchases",
    f"bool_or(transaction_type = '{SUBSCRIPTION}' and days_ago < 45) as subscribes",
    f"bool_or(source_system = '{CURRENT_SOURCE}') as on_current_till",
)
_FEATURES = (
    "recency",
    "log1p(recency)",
    "ln(frequency)",
    "ln(monetary)",
    "log1p(tenure)",
    "log1p(recent_purchases)",
    "log1p(recency * frequency / (tenure - recency + 30))",
    "subscribes",
    "on_current_till",
)


def predict_dormancy(star: Star, month: str) -> DataFrame:
    """Return the customers active at the end of ``month``, with their predicted ``risk`` of making no purchase in the
    next three months and the actual outcome, ``went_dormant``.

    A logistic regression is trained on the snapshot from three months earlier, whose labels were known by the end of
    ``month``, so no later sales leak into the prediction. Its ROC AUC is logged alongside a recency-only baseline.
    """
    training_month = shift_label(month, -DORMANT_MONTHS)
    examples_df = materialize(
        _build_labelled_examples(star.sales, training_month).unionByName(
            _build_labelled_examples(star.sales, month)
        ),
        "examples",
    )
    predictions_df = _with_dormancy_risk(
        examples_df.filter(examples_df.month == month),
        training=examples_df.filter(examples_df.month == training_month),
    )
    model_auc, baseline_auc = (
        area_under_roc(predictions_df, score_col) for score_col in ("risk", "recency")
    )
    log.info(
        "dormancy after %s: area under ROC %.3f, by recency alone %.3f",
        month,
        model_auc,
        baseline_auc,
    )
    return predictions_df.select("customer_id_std", "recency", "went_dormant", "risk")


def area_under_roc(predictions_df: DataFrame, score_col: str) -> float:
    """Return the ROC AUC of ``score_col`` as a predictor of ``went_dormant``."""
    evaluation_df = predictions_df.selectExpr(
        f"double({score_col}) as rawPrediction", "double(went_dormant) as label"
    )
    return BinaryClassificationEvaluator().evaluate(evaluation_df)


def _build_labelled_examples(sales_df: DataFrame, month: str) -> DataFrame:
    start, end = (
        period_start(parse_label(month)[1], MONTHLY, offset)
        for offset in (1, 1 + DORMANT_MONTHS)
    )
    future_purchases_df = sales_df.filter(IS_PURCHASE).filter(
        day_range_predicate("earned_date", start, end)
    )
    retained_df = (
        future_purchases_df.select("customer_id_std")
        .distinct()
        .withColumn("returned", lit(True))
    )
    return (
        build_rfm_snapshots(sales_df, [month], _HISTORY_AGGREGATES)
        .join(retained_df, "customer_id_std", "left")
        .selectExpr(
            "month",
            "customer_id_std",
            "recency",
            "returned is null as went_dormant",
            f"array({', '.join(f'double({feature})' for feature in _FEATURES)}) as features",
        )
    )


def _with_dormancy_risk(customers_df: DataFrame, training: DataFrame) -> DataFrame:
    """Add the predicted ``risk``, falling back to the smoothed base rate if ``training`` has fewer than two classes."""
    num_examples, num_dormant = training.selectExpr(
        "count(*)", "count_if(went_dormant)"
    ).first()
    if num_dormant in (0, num_examples):
        return customers_df.withColumn(
            "risk", lit((num_dormant + 1) / (num_examples + 2))
        )
    labelled_df = training.withColumns(
        {
            "features": array_to_vector(training.features),
            "label": training.went_dormant.cast("double"),
        }
    )
    model = LogisticRegression(regParam=1 / num_examples, maxIter=50, tol=1e-4).fit(
        labelled_df
    )
    terms = (
        customers_df.features[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return customers_df.withColumn(
        "risk", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )
