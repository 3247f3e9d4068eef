with fees as (
    select customer_id_std, payment_date as paid_at,
        payment_date > lag(payment_date) over (partition by customer_id_std order by payment_date) + interval 30 day
            as after_gap
    from @invoice_rows
    where transaction_type = 'Subscription' and payment_date is not null and customer_id_std is not null
),
runs as (
    select *, count(*) filter (where after_gap) over (partition by customer_id_std order by paid_at) as run from fees
)
select customer_id_std, min(paid_at) as valid_from, max(paid_at) + interval 30 day as valid_until, count(*) as payments
from runs
group by customer_id_std, run
