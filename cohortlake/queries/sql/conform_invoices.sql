select line_no, transaction_type, store_std, customer_id_std,
    printf('%s-%05d', left(transaction_type, 1),
        (select count(*) from @conform_orders) + row_number() over (order by line_no)) as order_id_std,
    payment_date, payment_type_std, case when transaction_type = 'Subscription' then amount else 0 end as total_num,
    amount as collections
from @invoice_rows
where store_std is not null and (transaction_type = 'Subscription' or payment_date is not null)
