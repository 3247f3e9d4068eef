with businesses as (select customer_id_std from @build_customers where is_business),
outcomes(table_name, outcome, amount) as (
    select if(source_system = 'Legacy', 'legacy_archive', 'order_export'),
        case when store_std is null then 'unknown_store'
            when customer_id_std is null or order_id_std is null then 'null_id'
            when customer_id_std in (from businesses) then 'business' else 'kept' end,
        total_num
    from @order_rows
    union all
    select 'invoice_export',
        case when transaction_type != 'Subscription' and payment_date is null then 'no_payment_date'
            when store_std is null then 'unknown_store' when customer_id_std is null then 'null_id'
            when customer_id_std in (from businesses) then 'business' else 'kept' end,
        amount
    from @invoice_rows
    union all
    select 'item_export', if(store_std is null, 'unknown_store', 'kept'), total from @item_rows
)
select table_name, outcome, count(*) as row_count, sum(amount)::decimal(22, 2) as amount from outcomes group by all
