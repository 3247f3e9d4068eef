with sides as (
    select true as is_old, customer_id_std, earned, total_num, collections from @exported_orders
    union all
    select false, customer_id_std, earned, total_num, collections from @merge_order_downloads
),
months as (
    select strftime(earned, '%Y-%m') as period_label,
        sum(if(is_old, total_num, 0))::decimal(22, 2) as revenue_before,
        sum(if(is_old, 0, total_num))::decimal(22, 2) as revenue_after,
        sum(if(is_old, collections, 0))::decimal(22, 2) as collections_before,
        sum(if(is_old, 0, collections))::decimal(22, 2) as collections_after,
        count(distinct customer_id_std) filter (where is_old) as customers_before,
        count(distinct customer_id_std) filter (where not is_old) as customers_after
    from sides anti join @business_accounts using (customer_id_std)
    where earned is not null and customer_id_std is not null
    group by 1
)
select *, (revenue_before, collections_before, customers_before)
    != (revenue_after, collections_after, customers_after) as restated
from months
