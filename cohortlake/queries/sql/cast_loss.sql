with orders as (
    select 'order_export' as table_name, 1 as counted, ready_by, paid, delivery, pieces, total from order_export
    union all
    select 'legacy_archive', 1, ready_by, paid, delivery, pieces, total from legacy_archive
),
cells as (
    select table_name, counted, unnest(['ready_by', 'paid', 'delivery', 'pieces', 'total']) as column_name,
        unnest(['date', 'boolean', 'boolean', 'smallint', 'decimal']) as target_type,
        unnest([ready_by, paid, delivery, pieces, total]) as cell
    from (values ('order_export'), ('legacy_archive')) names(table_name) left join orders using (table_name)
),
judged as (
    select *, case target_type
        when 'date' then regexp_full_match(@trim(cell), '[0-9]{4}-[0-9]{2}-[0-9]{2}') and @time(cell) is not null
        when 'boolean' then lower(@trim(cell)) in ('1', '0', 'true', 'false', 't', 'f', 'yes', 'no', 'y', 'n')
        when 'decimal' then @is_number(cell)
        else if(@is_number(cell), @trim(cell)::decimal(12, 0) between -32768 and 32767, false) end as fits
    from cells
)
select table_name, column_name, target_type, count(counted) as row_count,
    count(*) filter (where cell != '') as meaningful, count(*) filter (where cell != '' and not fits) as lost,
    if(row_count > 0, 100 * lost / row_count, 0) as lost_pct
from judged
group by table_name, column_name, target_type
