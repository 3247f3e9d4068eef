select source_system, transaction_type, count(*) as row_count,
    count(*) filter (where paid or source_system = 'Legacy') as paid_rows,
    sum(collections)::decimal(22, 2) as collections, count(earned_date) as earned_rows,
    sum(if(is_earned, total_num, 0))::decimal(22, 2) as earned_revenue,
    if(sum(earned_revenue) over () > 0, 100 * earned_revenue::double / sum(earned_revenue) over (), 0) as revenue_pct,
    min(earned_date) as first_earned, max(earned_date) as last_earned
from @build_sales
group by source_system, transaction_type
