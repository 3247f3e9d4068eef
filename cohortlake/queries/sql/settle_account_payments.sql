with charges as (
    select *, sum(worth) over (partition by customer_id_std order by earned, order_id_std) as reach
    from (
        select customer_id_std, order_id_std, min(earned) as earned, sum(total_num) as worth
        from @conform_orders
        where source_system = 'CC_2025' and payment_type_std = 'Receivable'
            and customer_id_std is not null and order_id_std is not null and earned is not null
        group by all
    )
    where worth > 0
), payments as (
    select customer_id_std, line_no, collections as worth,
        sum(collections) over (partition by customer_id_std order by payment_date, line_no) as reach
    from @conform_invoices
    where transaction_type = 'Invoice Payment' and customer_id_std is not null and collections > 0
), parts as (
    select customer_id_std, order_id_std, line_no, 'settled' as outcome,
        least(c.reach, p.reach) - greatest(c.reach - c.worth, p.reach - p.worth) as amount
    from charges c join payments p using (customer_id_std)
    union all
    select customer_id_std, order_id_std, null, 'uncovered', least(worth, reach - coalesce(total, 0))
    from charges left join (select customer_id_std, sum(worth) as total from payments group by 1) using (customer_id_std)
    union all
    select customer_id_std, null, line_no, 'credit', least(worth, reach - coalesce(total, 0))
    from payments left join (select customer_id_std, sum(worth) as total from charges group by 1) using (customer_id_std)
)
select customer_id_std, order_id_std, line_no, outcome, amount::decimal(22, 2) as amount from parts where amount > 0
