select row_number() over (order by sum(total_num) desc, customer_id_std)::int as debt_rank, customer_id_std,
    customer_name, count(*) as order_count, sum(total_num)::decimal(22, 2) as amount,
    min(placed_date) as oldest_order_date, max(days_outstanding) as max_days_outstanding
from @outstanding_orders
group by customer_id_std, customer_name
qualify debt_rank <= 20
