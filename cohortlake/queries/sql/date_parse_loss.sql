with date_columns(table_name, column_name) as (
    select table_name, unnest(['placed', 'ready_by', 'cleaned', 'collected', 'pickup_date', 'payment_date'])
    from (values ('order_export'), ('legacy_archive')) orders(table_name)
    union all
    values ('item_export', 'placed'), ('invoice_export', 'payment_date'), ('customer_export', 'signed_up_date')
)
select table_name, column_name, count(*) filter (where cell not in ('', 'nan', 'None')) as filled,
    count(*) filter (where cell not in ('', 'nan', 'None') and @time(cell) is null) as lost,
    if(filled > 0, 100 * lost / filled, 0) as lost_pct, lost_pct > 5 as warn
from date_columns left join @date_cells using (table_name, column_name)
group by table_name, column_name
