with cells(table_name, column_name, cell_value) as (
    select 'sales', unnest(['source_system', 'transaction_type', 'payment_type_std', 'store_std', 'route_category']),
        unnest([source_system, transaction_type, payment_type_std, store_std, route_category])
    from @build_sales
    union all
    select 'items', unnest(['source_system', 'store_std', 'item_category', 'service_type']),
        unnest([source_system, store_std, item_category, service_type])
    from @build_items
    union all
    select 'order_export', 'payment_type', payment_type from order_export
)
select *, count(*) as row_count,
    100 * row_count / sum(row_count) over (partition by table_name, column_name) as row_pct,
    list_contains(case column_name
        when 'source_system' then ['CC_2025', 'Legacy']
        when 'transaction_type' then ['Order', 'Subscription', 'Invoice Payment']
        when 'store_std' then ['Maple Wharf', 'Harbor']
        when 'route_category' then ['Inside', 'Outer', 'Other']
        when 'item_category' then ['Professional Wear', 'Traditional Wear', 'Home Linens', 'Extras', 'Others']
        when 'service_type' then ['Wash & Press', 'Dry Cleaning', 'Press Only', 'Other Service']
        else ['Stripe', 'Terminal', 'Cash', 'Receivable', 'Other'] end, cell_value) as in_domain
from cells
group by table_name, column_name, cell_value
qualify cell_value is not null
