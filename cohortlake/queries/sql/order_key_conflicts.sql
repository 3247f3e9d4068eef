with of_sales as (
    select order_id_std, count(*) as sale_rows, count(distinct customer_id_std) as customers,
        count(distinct source_system) as sources, count(distinct [months_since_cohort]) as cohort_ages
    from @build_sales
    group by 1
),
of_lines as (select order_id_std, count(distinct [item_cohort_month]) as item_months from @build_items group by 1)
select order_id_std, coalesce(columns(* exclude (order_id_std)), 0)
from (from of_sales full join of_lines using (order_id_std))
where order_id_std is not null and (sale_rows > 1 or item_months > 1)
