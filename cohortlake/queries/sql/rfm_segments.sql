select segment, count(*) as customers, sum(monetary)::decimal(22, 2) as revenue
from @rfm_scores join @rfm_snapshot using (customer_id_std)
group by segment
