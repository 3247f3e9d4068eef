with raw as (
    select 'CC_2025' as source_system, order_id::varchar as id_text, @account(customer_id) as customer_id_std,
        * exclude (order_id, customer_id)
    from order_export
    union all by name
    select 'Legacy' as source_system, @trim(order_id) as id_text, * exclude (order_id, customer_id) from @legacy_rows
),
cells as (
    select source_system, id_text, customer_id_std,
        coalesce(@store_by_id(store_id), @store_by_name(store_name),
            case when source_system = 'Legacy' then 'Maple Wharf' end) as store_std,
        @time(placed) as placed, @time(ready_by) as ready_by, @time(cleaned) as cleaned, @time(collected) as collected,
        @time(pickup_date) as pickup_date, @time(payment_date) as payment_date,
        @money(total) as total_num, @whole(pieces) as pieces, @whole(paid) != 0 as paid,
        @whole(delivery) = 1 as has_delivery, @payment_type(payment_type) as payment_type_std
    from raw
)
select source_system, store_std, customer_id_std,
    case when regexp_matches(id_text, '^[RHM]-') then id_text
        when starts_with(id_text, 'R') then 'R-' || substr(id_text, 2)
        else left(store_std, 1) || '-' || @pad5(id_text) end as order_id_std,
    placed, ready_by, cleaned, collected, pickup_date, payment_date,
    case when source_system = 'Legacy' then coalesce(cleaned, placed) else cleaned end as earned,
    total_num, pieces, paid, has_delivery, payment_type_std,
    case when not paid or payment_type_std = 'Receivable' then 0 else total_num end as collections
from cells
