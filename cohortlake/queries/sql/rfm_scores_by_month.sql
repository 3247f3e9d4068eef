with ranked as (
    select *, count(*) over same_month as n, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) over same_month as edges,
        row_number() over (same_month order by frequency, customer_id_std) as f_rank,
        row_number() over (same_month order by monetary, customer_id_std) as m_rank
    from @rfm_by_month
    window same_month as (partition by month_end)
),
scores as (
    select month_end, customer_id_std, monetary,
        (5 - len([edge for edge in edges if recency > round(edge, 6)]))::int as r_score,
        greatest(ceil(5 * (f_rank - 1) / (n - 1)), 1)::int as f_score,
        greatest(ceil(5 * (m_rank - 1) / (n - 1)), 1)::int as m_score
    from ranked
    where n >= 5
)
select *, case when least(r_score, f_score) >= 4 then 'Champions' when least(r_score, f_score) >= 3 then 'Loyal'
    when r_score >= 4 then 'Recent' when f_score >= 3 then 'At Risk' when r_score = 3 then 'Frequent'
    else 'Other' end as segment
from scores
