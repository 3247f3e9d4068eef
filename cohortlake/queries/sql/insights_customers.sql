with rules(rule_id, rule_value) as (
    select 'CUST_MOM', 100 * (now.customers / earlier.customers - 1) from @signal_month where earlier.customers > 0
    union all
    select 'NEW_CUST', 100 * now.at_age_0 / now.customers from @signal_month
    where now.customers > 0 and now.at_age_0 > 0
    union all
    select 'M1_RETENTION', 100 * now.at_age_1 / earlier.at_age_0 from @signal_month where earlier.at_age_0 > 0
    union all
    select 'REACTIVATIONS', reactivated_customers from @reactivations
    where period_label = '2026-01' and reactivated_customers > 0
    union all
    select 'MULTI_SERVICE', 100 * avg(is_multi_service::int) from @build_customer_quality
    where order_cohort_month = date '2026-01-01' having count(*) > 0
)
select '2026-01' as period_label, rule_id, rule_value, case rule_id
    when 'CUST_MOM' then if(v > 0, 'positive', 'negative')
    when 'NEW_CUST' then if(v >= 10, 'positive', 'neutral')
    when 'M1_RETENTION' then if(v >= 50, 'positive', if(v < 30, 'negative', 'neutral'))
    when 'REACTIVATIONS' then 'positive'
    else if(v >= 20, 'positive', 'neutral') end as sentiment
from (select *, round(rule_value, 10) as v from rules)
