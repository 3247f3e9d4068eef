with uses(check_name, id, is_missing) as (
    select 'orphan_orders', order_id_std, order_id_std not in (select order_id_std from @build_sales) from @build_items
    union all
    select 'unknown_customers', customer_id_std, customer_id_std not in (select customer_id_std from @build_customers)
    from @build_sales
    union all
    values ('orphan_orders', null, false), ('unknown_customers', null, false)
)
select check_name, count(distinct id) as key_count, count(distinct id) filter (where is_missing) as missing_keys,
    if(key_count > 0, 100 * missing_keys / key_count, 0) as missing_pct,
    count(id) filter (where is_missing) as affected_rows
from uses
group by check_name
