select count(*) as order_count, coalesce(sum(total_num), 0)::decimal(22, 2) as amount,
    count(distinct customer_id_std) as customer_count
from @unpaid_sales
