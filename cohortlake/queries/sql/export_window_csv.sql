with shown as (
    select * from @core_measures
    where period_label <= if(grain = 'monthly', '2025-11', '2026-W02')
    qualify row_number() over (partition by grain order by period_label desc) <= if(grain = 'monthly', 6, 13)
)
select grain, period_label, row_number() over (partition by grain order by period_label)::int as window_position,
    * exclude (grain, period_label, avg_order_value)
from shown
