with transactions as (
    select 'Order' as transaction_type, * from @conform_orders
    union all by name
    select * exclude (line_no), 'CC_2025' as source_system, true as paid, 0 as pieces, false as has_delivery,
        payment_date as placed, payment_date as cleaned, payment_date as collected, payment_date as earned
    from @conform_invoices
),
kept as (
    select t.*, c.cohort_month, coalesce(c.route_no, 0) as route_no
    from transactions t left join @build_customers c using (customer_id_std)
    where customer_id_std is not null and order_id_std is not null and c.is_business is not true
),
covered as (
    select order_id_std from kept join @subscription_periods using (customer_id_std)
    where transaction_type = 'Order' and earned between valid_from and valid_until
)
select source_system, transaction_type, payment_type_std, store_std, customer_id_std, order_id_std, total_num,
    collections, paid, k.earned is not null as is_earned, k.placed::date as placed_date, k.earned::date as earned_date,
    date_trunc('month', k.earned)::date as order_cohort_month, cohort_month,
    (12 * (year(k.earned) - year(cohort_month)) + month(k.earned) - month(cohort_month))::int as months_since_cohort,
    k.ready_by::date as ready_by, k.cleaned::date as cleaned, k.collected::date as collected,
    k.pickup_date::date as pickup_date, k.payment_date::date as payment_date,
    case when has_delivery then k.collected::date end as delivery_date, pieces, has_delivery,
    k.pickup_date is not null as has_pickup, route_no,
    case when route_no between 1 and 3 then 'Inside' when route_no > 3 then 'Outer' else 'Other' end as route_category,
    order_id_std in (select order_id_std from covered) as is_subscription_service,
    case when transaction_type = 'Order'
        then try_cast(trunc((epoch(k.cleaned) - epoch(k.placed)) / 86400) as smallint) end as processing_days,
    case when transaction_type = 'Order'
        then try_cast(trunc((epoch(k.collected) - epoch(k.cleaned)) / 86400) as smallint) end as time_in_store_days,
    try_cast(trunc((epoch(k.payment_date) - epoch(k.placed)) / 86400) as smallint) as days_to_payment
from kept k
