select period_label, revenue_rank::int as revenue_rank, customer_id_std, customer_name, revenue
from @revenue_pareto
where revenue_rank <= 20
