with spent as (
    select sum(total_num)::double as revenue from @period_sales where period_label = '2026-01' group by customer_id_std
),
top_fifth as (
    select sum(revenue) from spent where revenue >= (select round(quantile_cont(revenue, 0.8), 6) from spent)
),
rules(rule_id, rule_value) as (
    select 'REV_MOM', 100 * (now.revenue / earlier.revenue - 1) from @signal_month where earlier.revenue > 0
    union all
    select 'REV_YOY', 100 * (now.revenue / year_ago.revenue - 1) from @signal_month where year_ago.revenue > 0
    union all
    select 'SUB_SHARE', 100 * (now.rev_sub / now.revenue - earlier.rev_sub / earlier.revenue)
    from @signal_month where now.revenue > 0 and earlier.revenue > 0
    union all
    select 'CONCENTRATION', 100 * (from top_fifth) / now.revenue from @signal_month where now.revenue > 0
)
select '2026-01' as period_label, rule_id, rule_value, case rule_id
    when 'REV_MOM' then if(v > 0, 'positive', 'negative')
    when 'REV_YOY' then if(v > 2, 'positive', if(v < -2, 'negative', 'neutral'))
    when 'SUB_SHARE' then if(v > 0, 'positive', if(v < -2, 'negative', 'neutral'))
    else if(v > 85, 'negative', 'neutral') end as sentiment
from (select *, round(rule_value, 10) as v from rules)
