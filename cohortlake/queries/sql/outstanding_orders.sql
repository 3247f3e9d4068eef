select customer_id_std, customer_name, order_id_std, placed_date, total_num, days_outstanding
from @unpaid_sales join @build_customers using (customer_id_std)
