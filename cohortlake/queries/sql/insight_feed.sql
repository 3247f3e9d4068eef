with signals as (
    select 'monthly' as grain, 'revenue' as category, * from @insights_revenue
    union all
    select 'monthly', 'customers', * from @insights_customers
    union all
    select 'monthly', 'operations', * exclude (subject) from @insights_operations
    union all
    select 'monthly', 'payments', * from @insights_payments
    union all
    select 'weekly', case when starts_with(rule_id, 'WRev') then 'revenue' when rule_id = 'WCust_WOW' then 'customers'
        when rule_id = 'WCollection_Rate' then 'payments' else 'operations' end, *
    from @insights_weekly
)
select grain, period_label, rule_id, category, rule_value, sentiment,
    row_number() over (partition by grain order by category, rule_id)::int as feed_position
from signals
