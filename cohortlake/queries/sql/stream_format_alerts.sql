with cells as (
    select file_name, file_modified,
        unnest(['placed', 'ready_by', 'cleaned', 'collected', 'pickup_date', 'payment_date']) as column_name,
        unnest([placed, ready_by, cleaned, collected, pickup_date, payment_date]) as cell
    from order_downloads
)
select file_name, file_modified, column_name, count(*) filter (where cell not in ('', 'nan', 'None')) as filled,
    count(*) filter (where cell not in ('', 'nan', 'None') and @time(cell) is null) as lost, lost * 20 > filled as alert
from cells
group by file_name, file_modified, column_name
