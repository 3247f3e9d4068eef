"""Test models and estimates against NumPy reference implementations, exact counts and held-out outcomes."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from cohortlake.models import dormancy, forecast, lifetime_value
from cohortlake.plans.calendar import Periods
from cohortlake.plans.tables import Star
from cohortlake.queries import customers, models, periods
from cohortlake.queries.inputs import AS_OF, load_star
from cohortlake.reports.estimates import approx_active_customers
from tests.support import expected_rows, create_df, collect_by_key, collect_rows

HISTORY_SCHEMA = "repeat_visits int, last_visit_day int, age_days int"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def filter_sales_up_to(star, cutoff_date):
    return Star(
        star.spark,
        lambda table: star.read(table).filter(f"earned_date <= '{cutoff_date}'"),
    )


@pytest.mark.parametrize(
    "query",
    [
        models.customer_clusters,
        models.dormancy_prediction,
        models.probabilistic_clv,
        models.weekly_revenue_forecast,
        periods.approx_active_customers,
        customers.approx_spend_thresholds,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_clusters_converge_with_inertia_no_higher_than_rfm_segments(spark, folder):
    features_by_customer = {
        customer_id: (recency, math.log(frequency), math.log(monetary))
        for customer_id, recency, frequency, monetary in expected_rows(
            folder, "rfm_snapshot"
        )
    }
    ids, segments, clusters, distances = map(
        np.array, zip(*collect_rows(models.customer_clusters(spark, folder)))
    )
    assert dict(zip(ids, segments)) == {
        row.customer_id_std: row.segment for row in expected_rows(folder, "rfm_scores")
    }
    points = np.array([features_by_customer[customer_id] for customer_id in ids])
    points = (points - points.mean(0)) / points.std(0)

    def get_centroids(labels):
        return np.array([points[labels == label].mean(0) for label in labels])

    assert set(clusters) <= set(range(6))
    assert distances == pytest.approx(
        np.linalg.norm(points - get_centroids(clusters), axis=1), abs=1e-9
    )
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(get_centroids(clusters), axis=0), axis=2
    ).min(1)
    assert np.mean(min_distances < distances - 1e-9) <= 0.05
    assert (distances**2).sum() <= (
        (points - get_centroids(segments)) ** 2
    ).sum() + 1e-9


def test_dormancy_model_beats_recency_baseline_without_data_leakage(spark, medium_dir):
    result_df = models.dormancy_prediction(spark, medium_dir)
    predictions = collect_by_key(
        result_df, "customer_id_std", "recency", "went_dormant", "risk"
    )
    purchases = expected_rows(medium_dir, "purchases")
    retained_ids = {
        sale.customer_id_std
        for sale in purchases
        if "2025-11" <= str(sale.earned_date) < "2026-02"
    }
    assert all(
        dormant == (customer_id not in retained_ids)
        for customer_id, (_, dormant, _) in predictions.items()
    )
    recency, dormant, risk = map(np.array, zip(*predictions.values()))

    def compute_roc_auc(scores):
        return (np.sign(scores[dormant][:, None] - scores[~dormant]).mean() + 1) / 2

    assert compute_roc_auc(risk) > compute_roc_auc(recency)
    assert abs(risk.mean() - dormant.mean()) < 0.1
    point_in_time_df = dormancy.predict_dormancy(
        filter_sales_up_to(load_star(spark, medium_dir), "2025-10-31"), "2025-10"
    )
    assert collect_by_key(point_in_time_df, "customer_id_std", "risk") == pytest.approx(
        dict(zip(predictions, risk)), abs=1e-6
    )


def simulate_histories(model, num_customers):
    rng = np.random.default_rng(5)
    for _ in range(num_customers):
        age = int(rng.integers(30, 400))
        visit_rate = rng.gamma(model.r, 1 / model.alpha)
        dropout_prob = rng.beta(model.a, model.b)
        visit_times = np.sort(rng.uniform(0, age, rng.poisson(visit_rate * age)))[
            : rng.geometric(dropout_prob)
        ]
        yield len(visit_times), (
            math.ceil(visit_times[-1]) if len(visit_times) else 0
        ), age


def reference_log_likelihood(model, histories):
    r, alpha, a, b = model
    total = 0
    for x, t_x, age in histories:
        total += math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        total += (
            math.lgamma(a + b)
            + math.lgamma(b + x)
            - math.lgamma(b)
            - math.lgamma(a + b + x)
        )
        log_dropout_term = (
            math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + t_x)
            if x
            else -math.inf
        )
        total += np.logaddexp(-(r + x) * math.log(alpha + age), log_dropout_term)
    return total


def test_clv_fit_recovers_simulated_parameters_and_maximizes_likelihood(spark):
    true_model = lifetime_value.BetaGeoModel(r=0.8, alpha=15.0, a=0.7, b=4.0)
    histories = list(simulate_histories(true_model, 6000))
    fitted_model = lifetime_value.fit(create_df(spark, HISTORY_SCHEMA, histories))
    assert fitted_model == pytest.approx(true_model, rel=0.2)
    fitted_log_likelihood = reference_log_likelihood(fitted_model, histories)
    for perturbation in np.vstack([np.eye(4), -np.eye(4)]) * 0.002:
        assert (
            reference_log_likelihood(
                np.array(fitted_model) * (1 + perturbation), histories
            )
            < fitted_log_likelihood
        )


@pytest.mark.parametrize(
    "histories",
    [[(0, 0, 0)], [(0, 0, 90), (0, 0, 10)], [(40, 40, 40)] * 3, [(1, 1, 46000)]],
)
def test_clv_predictions_are_bounded_when_no_finite_mle_exists(spark, histories):
    histories_df = create_df(spark, HISTORY_SCHEMA, histories)
    predictions_df = lifetime_value.predict(
        histories_df, lifetime_value.fit(histories_df), 90
    )
    for p_alive, visits in collect_rows(predictions_df, "p_alive", "expected_visits"):
        assert 0 <= p_alive <= 1 and 0 <= visits <= 91


def test_clv_predictions_match_published_closed_form(spark):
    r, alpha, a, b = model = lifetime_value.BetaGeoModel(
        r=0.4, alpha=13.0, a=0.36, b=2.4
    )
    cases = [
        (0, 0, 0),
        (0, 0, 300),
        (1, 2, 3),
        (5, 20, 200),
        (60, 390, 395),
        (390, 395, 395),
    ]
    histories_df = create_df(spark, HISTORY_SCHEMA, cases)
    for x, t_x, age, p_alive, visits in collect_rows(
        lifetime_value.predict(histories_df, model, 90)
    ):
        k, z = np.arange(3000), 90 / (alpha + age + 90)
        hypergeometric = (
            1
            + np.cumprod(
                (r + x + k) * (b + x + k) / (a + b + x - 1 + k) / (k + 1) * z
            ).sum()
        )
        expected_p_alive = 1 / (
            1
            + (a / (b + x - 1) * ((alpha + age) / (alpha + t_x)) ** (r + x) if x else 0)
        )
        assert p_alive == pytest.approx(expected_p_alive)
        assert visits == pytest.approx(
            expected_p_alive
            * (a + b + x - 1)
            / (a - 1)
            * (1 - (1 - z) ** (r + x) * hypergeometric)
        )


def test_clv_counts_visits_as_distinct_earned_order_dates_in_current_source_system(
    spark, folder
):
    visit_dates = defaultdict(set)
    spend = defaultdict(float)
    cutoff_date = date(2026, 1, 31)
    for sale in expected_rows(folder, "build_sales"):
        is_current_order = (sale.source_system, sale.transaction_type) == (
            "CC_2025",
            "Order",
        )
        if is_current_order and sale.is_earned and sale.earned_date <= cutoff_date:
            visit_dates[sale.customer_id_std].add(sale.earned_date)
            spend[sale.customer_id_std] += float(sale.total_num)
    result = models.probabilistic_clv(spark, folder).collect()
    assert {row.customer_id_std: row[1:4] for row in result} == {
        customer_id: (
            len(visits) - 1,
            (max(visits) - min(visits)).days,
            (cutoff_date - min(visits)).days,
        )
        for customer_id, visits in visit_dates.items()
    }
    for row in result:
        assert row.future_value == pytest.approx(
            row.expected_visits * spend[row[0]] / len(visit_dates[row[0]]), abs=1e-6
        )


def test_forecast_error_is_within_tolerance_of_baseline_without_data_leakage(
    spark, folder
):
    revenue = defaultdict(float)
    for sale in expected_rows(folder, "build_sales"):
        if sale.is_earned:
            revenue[
                sale.route_no, sale.earned_date - timedelta(sale.earned_date.weekday())
            ] += float(sale.total_num)
    rows = models.weekly_revenue_forecast(spark, folder).collect()
    assert len(rows) == 13 * len({route for route, _ in revenue})
    for row in rows:
        week_start = date.fromisoformat(f"{row.period_label}-1")
        lagged_revenue = [
            revenue[row.route_no, week_start - timedelta(weeks=lag)] for lag in range(4)
        ]
        assert (float(row.actual), row.baseline) == pytest.approx(
            (lagged_revenue[0], sum(lagged_revenue[1:]) / 3), abs=1e-4
        )
    mae = np.abs(
        [
            (row.forecast - float(row.actual), row.baseline - float(row.actual))
            for row in rows
        ]
    ).mean(0)
    assert mae[0] <= 1.25 * mae[1]

    point_in_time_df = forecast.weekly_revenue_forecast(
        filter_sales_up_to(load_star(spark, folder), "2026-01-04"), AS_OF
    )
    expected = {
        row.route_no: row.forecast for row in rows if row.period_label == "2026-W02"
    }
    assert collect_by_key(
        point_in_time_df.filter("period_label = '2026-W02'"), "route_no", "forecast"
    ) == pytest.approx(expected)


def test_active_customer_estimates_are_close_to_exact_counts(spark, folder):
    ids_by_period = defaultdict(list)
    for sale in expected_rows(folder, "period_sales"):
        ids_by_period[sale.period_label] += (
            [sale.customer_id_std] if sale.transaction_type != "Invoice Payment" else []
        )
    estimates = {
        row[1]: row[2:]
        for row in collect_rows(periods.approx_active_customers(spark, folder))
    }
    for grain, window in (("monthly", 6), ("weekly", 13)):
        labels = sorted(
            row.period_label
            for row in expected_rows(folder, "available_periods")
            if row.grain == grain
        )
        for end, label in enumerate(labels, 1):
            exact_counts = [
                len(set().union(*map(ids_by_period.get, labels[:end][-span:])))
                for span in (1, window, end)
            ]
            sale_count, *approx_counts = estimates.pop(label)
            assert sale_count == len(
                ids_by_period[label]
            ) and approx_counts == pytest.approx(exact_counts, rel=0.05)
    assert not estimates


def test_active_customer_estimates_ignore_duplicates_and_row_order(spark):
    def collect_estimates(sales_df):
        estimates_df = approx_active_customers(
            Star(spark, lambda _: sales_df), Periods(AS_OF)
        )
        return collect_by_key(
            estimates_df,
            "period_label",
            "customers",
            "trailing_customers",
            "customers_to_date",
        )

    date_literal = "date'2025-09-01'"
    column_exprs = (
        "'Order' as transaction_type",
        f"{date_literal} as earned_date",
        f"{date_literal} as order_cohort_month",
    )
    sales_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "string(id) as customer_id_std", *column_exprs
    )
    baseline = collect_estimates(sales_df)
    assert baseline == collect_estimates(sales_df.union(sales_df).repartition(5))
    assert baseline["2025-09"] == pytest.approx((50_000,) * 3, rel=0.05)


def test_approx_spend_thresholds_are_within_rank_error_tolerance(spark, folder):
    metrics_by_month = defaultdict(list)
    for row in expected_rows(folder, "build_customer_quality"):
        metrics_by_month[row.order_cohort_month].append(
            (row.monthly_revenue, row.monthly_items)
        )
    rows = collect_rows(customers.approx_spend_thresholds(spark, folder))
    assert len(rows) == 4 * len(metrics_by_month)
    for month, percentile, count, *thresholds in rows:
        assert count == len(metrics_by_month[month])
        for threshold, values in zip(thresholds, zip(*metrics_by_month[month])):
            assert (
                sum(value < threshold for value in values)
                <= (percentile + 1) / 100 * count + 1
            )
            assert (
                sum(value <= threshold for value in values)
                >= (percentile - 1) / 100 * count - 1
            )
            assert min(values) <= threshold <= max(values)
