with of_sales as (
    select order_cohort_month, count(*) as earned_rows, count(*) - count(l.order_id_std) as rows_without_lines
    from @build_sales s
    left join (select distinct order_id_std from @build_items where not is_business) l using (order_id_std)
    where is_earned
    group by 1
),
of_customers as (
    select order_cohort_month, count(*) as customer_months,
        count(*) filter (where monthly_revenue > 0 and monthly_items = 0) as revenue_without_items
    from @build_customer_quality
    group by 1
)
select order_cohort_month, coalesce(columns(* exclude (order_cohort_month)), 0)
from (from of_sales full join of_customers using (order_cohort_month))
