select store_std, strftime(earned, '%G-W%V') as period_label, count(*) as order_rows,
    count(distinct customer_id_std) as customers, sum(total_num)::decimal(22, 2) as revenue,
    sum(collections)::decimal(22, 2) as collections, count(*) filter (where has_delivery) + count(pickup_date) as stops
from @exported_orders anti join @business_accounts using (customer_id_std)
where earned is not null and customer_id_std is not null
group by all
