-- The periods that the signals compare, with zeros where they have no data.
with compared as (select unnest(['2026-01', '2025-12', '2025-01', '2026-W07', '2026-W06']) as period_label),
lines as (
    select period_label, sum(quantity) as items, sum(if(express, quantity, 0)) as express from @period_lines group by 1
)
select period_label, count(customer_id_std) as sale_rows, coalesce(sum(total_num), 0)::double as revenue,
    sum(if(transaction_type = 'Subscription' or is_subscription_service, total_num, 0))::double as rev_sub,
    coalesce(sum(s.collections), 0)::double as collections,
    sum(if(payment_type_std in ('Stripe', 'Terminal'), s.collections, 0))::double as digital,
    sum(if(source_system = 'CC_2025' and not paid, total_num, 0))::double as unpaid,
    count(distinct customer_id_std) as payers,
    count(distinct customer_id_std) filter (where transaction_type != 'Invoice Payment') as customers,
    count(distinct customer_id_std) filter (where months_since_cohort = 0) as at_age_0,
    count(distinct customer_id_std) filter (where months_since_cohort = 1) as at_age_1,
    count(*) filter (where has_delivery) as deliveries, deliveries + count(*) filter (where has_pickup) as stops,
    sum(if(route_category = 'Inside', has_delivery::int + has_pickup::int, 0)) as inside_stops,
    avg(total_num) filter (where has_delivery) as rev_per_delivery,
    avg(processing_days) as processing_days, avg(days_to_payment) as days_to_payment,
    coalesce(any_value(items), 0) as items, coalesce(any_value(express), 0) as express
from compared left join @period_sales s using (period_label) left join lines using (period_label)
group by period_label
