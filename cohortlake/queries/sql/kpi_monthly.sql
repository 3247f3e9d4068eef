select strftime(first_day, '%b %Y') as period_label, revenue, collections, customers,
    (select count(*) from @build_customers where cohort_month = first_day) as new_customers,
    items_total, stops, subscriptions, avg_processing_days, revenue_vs_prior, customers_vs_prior, collection_rate,
    case when first_day = date '2026-01-01' then (select arg_min(sentiment, rule_id) from @insights_revenue) end
        as revenue_trend
from @period_kpis
where grain = 'monthly' and recency <= 6
