with of_sales as (
    select grain, period_label, count(*) as sale_rows, count(distinct customer_id_std) as payers,
        count(distinct customer_id_std) filter (where transaction_type != 'Invoice Payment') as customers,
        count(distinct customer_id_std) filter (where transaction_type = 'Subscription') as subscribers,
        count(distinct customer_id_std) filter (where is_subscription_service) as subscriptions,
        sum(total_num)::decimal(22, 2) as revenue, sum(collections)::decimal(22, 2) as collections,
        sum(if(transaction_type = 'Subscription' or is_subscription_service, total_num, 0))::decimal(22, 2) as rev_sub,
        count(*) filter (where has_delivery) as deliveries, count(*) filter (where has_pickup) as pickups,
        deliveries + pickups as stops, avg(processing_days) as avg_processing_days
    from @period_sales
    group by grain, period_label
),
of_lines as (
    select grain, period_label, sum(quantity) as items, sum(quantity) filter (where is_subscription_service) as covered
    from @period_lines left join @order_lookup using (order_id_std)
    group by grain, period_label
)
select * exclude (items, covered), coalesce(items, 0)::bigint as items_total, coalesce(covered, 0)::bigint as items_sub
from of_sales full join of_lines using (grain, period_label)
