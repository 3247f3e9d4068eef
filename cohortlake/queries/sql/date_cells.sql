with orders as (
    select 'order_export' as table_name, placed, ready_by, cleaned, collected, pickup_date, payment_date
    from order_export
    union all
    select 'legacy_archive', placed, ready_by, cleaned, collected, pickup_date, payment_date from legacy_archive
)
select table_name,
    unnest(['placed', 'ready_by', 'cleaned', 'collected', 'pickup_date', 'payment_date']) as column_name,
    unnest([placed, ready_by, cleaned, collected, pickup_date, payment_date]) as cell
from orders
union all
select 'item_export', 'placed', placed from item_export
union all
select 'invoice_export', 'payment_date', payment_date from invoice_export
union all
select 'customer_export', 'signed_up_date', signed_up_date from customer_export
