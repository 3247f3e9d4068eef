with checks(table_name, check_name, observed) as (
    select 'customers', unnest(['not_empty', 'null_customer_id']), unnest([count(*), count(*) - count(customer_id_std)])
    from @build_customers
    union all
    select 'sales', unnest(['not_empty', 'null_customer_id', 'null_order_id']),
        unnest([count(*), count(*) - count(customer_id_std), count(*) - count(order_id_std)])
    from @build_sales
    union all
    select 'items', unnest(['not_empty', 'null_customer_id', 'null_order_id']),
        unnest([count(*), count(*) - count(customer_id_std), count(*) - count(order_id_std)])
    from @build_items
    union all
    select 'customer_quality', unnest(['not_empty', 'null_customer_id', 'revenue']),
        unnest([count(*), count(*) - count(customer_id_std),
            coalesce(sum(monthly_revenue), 0) - (select coalesce(sum(total_num), 0) from @build_sales where is_earned)])
    from @build_customer_quality
)
select table_name, check_name, observed::decimal(22, 2) as observed,
    case check_name when 'not_empty' then observed > 0 when 'revenue' then observed between -1 and 1
        else observed = 0 end as passed
from checks
