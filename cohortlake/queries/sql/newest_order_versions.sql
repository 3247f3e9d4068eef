with cells as (
    select file_modified, line_no, coalesce(@store_by_id(store_id), @store_by_name(store_name)) as store_std,
        left(store_std, 1) || '-' || @pad5(order_id) as order_id_std, @account(customer_id) as customer_id_std,
        @time(placed) as placed, @time(cleaned) as earned, @money(total) as total_num, @whole(paid) != 0 as paid,
        @payment_type(payment_type) as payment_type_std
    from @genuine_downloads
)
select *, if(paid and payment_type_std != 'Receivable', total_num, 0) as collections,
    count(*) over (partition by order_id_std) as versions
from cells
where order_id_std is not null
qualify row_number() over (partition by order_id_std order by file_modified desc, line_no desc) = 1
