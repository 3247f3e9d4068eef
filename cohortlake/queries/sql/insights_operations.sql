with lines as (select * from @period_lines where period_label = '2026-01'),
rules(rule_id, rule_value, subject) as (
    (select 'TOP_CATEGORY', sum(quantity)::double, item_category from lines group by 3 order by 2 desc, 3 limit 1)
    union all
    (select 'TOP_SERVICE', sum(quantity), service_type from lines group by 3 order by 2 desc, 3 limit 1)
    union all
    select 'EXPRESS_SHARE', 100 * now.express / now.items, null from @signal_month where now.items > 0
    union all
    select 'DELIVERY_RATE', 100 * now.deliveries / now.stops, null from @signal_month where now.stops > 0
    union all
    select 'REV_PER_DELIVERY', now.rev_per_delivery, null from @signal_month where now.deliveries > 0
    union all
    select 'GEO_SHIFT', 100 * (now.inside_stops / now.stops - earlier.inside_stops / earlier.stops), null
    from @signal_month where now.stops > 0 and earlier.stops > 0
    union all
    select 'PROCESSING_TIME', now.processing_days, null from @signal_month where now.processing_days is not null
)
select '2026-01' as period_label, rule_id, rule_value, subject, case rule_id
    when 'EXPRESS_SHARE' then if(v >= 20, 'positive', 'neutral')
    when 'REV_PER_DELIVERY' then if(v >= 100, 'positive', 'neutral')
    when 'PROCESSING_TIME' then if(v > 3, 'negative', 'positive')
    else 'neutral' end as sentiment
from (select *, round(rule_value, 10) as v from rules)
