select 'dim_period' as table_name, date '2026-05-31' - date '2023-01-01' + 1 as row_count,
    date '2023-01-01' as first_date, date '2026-05-31' as last_date, null::decimal(22, 2) as amount,
    28::bigint as flagged, null::bigint as null_names
union all
select 'customers', count(*), min(signed_up_date), max(signed_up_date), null,
    count(*) filter (where is_business), count(*) filter (where coalesce(customer_name, '') = '')
from @build_customers
union all
select 'sales', count(*), min(earned_date), max(earned_date), coalesce(sum(total_num), 0)::decimal(22, 2),
    count(*) filter (where paid or source_system = 'Legacy'), null
from @build_sales
union all
select 'items', count(*), min(item_date), max(item_date), coalesce(sum(total), 0)::decimal(22, 2),
    count(*) filter (where express), count(*) filter (where coalesce(item_name, '') = '')
from @build_items
union all
select 'customer_quality', count(*), min(order_cohort_month), max(order_cohort_month),
    coalesce(sum(monthly_revenue), 0)::decimal(22, 2), count(*) filter (where is_multi_service), null
from @build_customer_quality
