select coalesce(a.segment, 'Inactive') as from_segment, coalesce(b.segment, 'Inactive') as to_segment,
    count(*) as customers, customers / sum(customers) over (partition by from_segment) as from_share,
    sum(coalesce(b.monetary, 0) - coalesce(a.monetary, 0))::decimal(22, 2) as monetary_change
from (select * from @rfm_scores_by_month where month_end = date '2025-10-31') a
full join (select * from @rfm_scores_by_month where month_end = date '2026-01-31') b using (customer_id_std)
group by 1, 2
