with lines as (select * from @build_items where not is_business),
months as (
    select s.customer_id_std, coalesce(l.item_cohort_month, s.order_cohort_month) as order_cohort_month,
        sum(if(transaction_type = 'Order', total_num, 0))::decimal(22, 2) as order_revenue,
        sum(if(transaction_type = 'Subscription', total_num, 0))::decimal(22, 2) as subscription_revenue,
        sum(total_num)::decimal(22, 2) as monthly_revenue,
        bool_or(is_subscription_service or (transaction_type = 'Subscription' and total_num > 0)) as subscribes
    from @build_sales s left join (select distinct order_id_std, item_cohort_month from lines) l using (order_id_std)
    where is_earned
    group by 1, 2
),
services as (
    select customer_id_std, item_cohort_month as order_cohort_month, sum(quantity) as quantity, sum(total) as total
    from lines
    group by 1, 2, service_type
),
counted as (
    select m.*, coalesce(sum(quantity), 0)::bigint as monthly_items,
        greatest(count(*) filter (where monthly_revenue > 0 and total * 10 >= monthly_revenue),
            if(sum(quantity) > 0, 1, 0))::int as services_used
    from months m left join services using (customer_id_std, order_cohort_month)
    group by all
)
select * exclude (subscribes), subscribes or services_used >= 2 as is_multi_service from counted
