with weeks as (
    select any_value(f) filter (where period_label = '2026-W07') as now,
        any_value(f) filter (where period_label = '2026-W06') as earlier,
        (select avg(revenue) from (
            select revenue from @payment_measures
            where grain = 'weekly' and period_label < '2026-W07' order by period_label desc limit 4
        )) as usual
    from @signal_figures f
),
rules(rule_id, rule_value) as (
    select 'WRev_WOW', 100 * (now.revenue / earlier.revenue - 1) from weeks where earlier.revenue > 0
    union all
    select 'WRev_TREND', 100 * (now.revenue / usual - 1) from weeks where usual > 0 and now.sale_rows > 0
    union all
    select 'WCust_WOW', 100 * (now.payers / earlier.payers - 1) from weeks where earlier.payers > 0
    union all
    select 'WStops_WOW', 100 * (now.stops / earlier.stops - 1) from weeks where earlier.stops > 0
    union all
    select 'WItems_WOW', 100 * (now.items / earlier.items - 1) from weeks where earlier.items > 0
    union all
    select 'WProcessing', now.processing_days from weeks where now.processing_days is not null
    union all
    select 'WCollection_Rate', 100 * now.collections / now.revenue from weeks where now.revenue > 0
    union all
    select 'WDelivery_Rate', 100 * now.deliveries / now.stops from weeks where now.stops > 0
)
select '2026-W07' as period_label, rule_id, rule_value, case rule_id
    when 'WRev_WOW' then if(v > 2, 'positive', if(v < -2, 'negative', 'neutral'))
    when 'WRev_TREND' then if(v > 5, 'positive', if(v < -5, 'negative', 'neutral'))
    when 'WProcessing' then if(v > 3, 'negative', 'positive')
    when 'WCollection_Rate' then if(v >= 90, 'positive', if(v < 70, 'negative', 'neutral'))
    when 'WDelivery_Rate' then 'neutral'
    else if(v > 0, 'positive', 'negative') end as sentiment
from (select *, round(rule_value, 10) as v from rules)
