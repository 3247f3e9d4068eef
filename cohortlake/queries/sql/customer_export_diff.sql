with cells as (
    select unnest(['customer_name', 'store_id', 'signed_up_date', 'route_no', 'business_id', 'phone']) as column_name,
        unnest([b.customer_name, b.store_id, b.signed_up_date, b.route_no, b.business_id, b.phone]) as was,
        unnest([c.customer_name, c.store_id, c.signed_up_date, c.route_no, c.business_id, c.phone]) as now
    from (select 1) left join (customer_export_prior b join customer_export c using (customer_id)) on true
)
select 'baseline_rows' as finding, 'customer_id' as column_name, count(*) as tally from customer_export_prior
union all
select 'current_rows', 'customer_id', count(*) from customer_export
union all
select 'only_baseline', 'customer_id', count(*) from customer_export_prior anti join customer_export using (customer_id)
union all
select 'only_current', 'customer_id', count(*) from customer_export anti join customer_export_prior using (customer_id)
union all
select 'extra_column', 'email', 1
union all
select 'cell_mismatch', column_name, count(*) filter (where
    case when @is_number(was) and @is_number(now)
        then abs(@trim(was)::decimal(30, 20) - @trim(now)::decimal(30, 20)) > 0.000001
        else coalesce(was, '') != coalesce(now, '') end)
from cells
group by column_name
