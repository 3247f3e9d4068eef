with rules(rule_id, rule_value) as (
    select 'DIGITAL_PAYMENT', 100 * now.digital / now.collections from @signal_month where now.collections > 0
    union all
    select 'COLLECTION_RATE', 100 * now.collections / now.revenue from @signal_month where now.revenue > 0
    union all
    select 'AVG_DAYS_PAYMENT', now.days_to_payment - earlier.days_to_payment from @signal_month
    where earlier.days_to_payment > 0 and now.days_to_payment is not null
    union all
    select 'OUTSTANDING_PCT', 100 * now.unpaid / now.revenue from @signal_month where now.revenue > 0
)
select '2026-01' as period_label, rule_id, rule_value, case rule_id
    when 'DIGITAL_PAYMENT' then if(v >= 70, 'positive', 'neutral')
    when 'COLLECTION_RATE' then if(v >= 90, 'positive', if(v < 70, 'negative', 'neutral'))
    when 'AVG_DAYS_PAYMENT' then if(v < 0, 'positive', if(v > 1, 'negative', 'neutral'))
    else if(v > 10, 'negative', if(v <= 5, 'positive', 'neutral')) end as sentiment
from (select *, round(rule_value, 10) as v from rules)
