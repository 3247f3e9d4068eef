with of_orders as (select order_id_std, count(*) as n, sum(total_num) as total from @exported_orders group by 1),
of_lines as (select order_id_std, count(*) as n, sum(total) as total from @build_items group by 1)
select order_id_std, coalesce(o.n, 0) as order_rows, coalesce(l.n, 0) as line_count,
    coalesce(o.total, 0)::decimal(22, 2) as order_total, coalesce(l.total, 0)::decimal(22, 2) as line_total,
    case when o.n is null then 'no_order' when l.n is null then 'no_lines'
        when abs(o.total - l.total) > 1 then 'amount' end as problem
from of_orders o full join of_lines l using (order_id_std)
where order_id_std is not null and problem is not null
