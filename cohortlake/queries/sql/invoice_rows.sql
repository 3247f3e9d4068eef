select line_no, @name_key(i.customer_name) as name_key, n.customer_id_std,
    case when reference_text ilike 'subscription%' then 'Subscription' else 'Invoice Payment' end as transaction_type,
    coalesce(@store_by_id(store_id), @store_by_name(store_name)) as store_std,
    @time(payment_date) as payment_date, @payment_type(payment_method) as payment_type_std, @money(amount) as amount
from invoice_export i left join @customer_name_lookup n on n.name_key = @name_key(i.customer_name)
