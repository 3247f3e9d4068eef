select row_number() over (order by days_outstanding desc nulls last, order_id_std, customer_id_std, total_num)::int
    as age_rank, *
from @outstanding_orders
qualify age_rank <= 20
