with grid as (select period_label, unnest([0, 1, 2, 3]) as cohort_age from @available_months),
lines as (select period_label, age as cohort_age, sum(quantity) as items from @aged_lines group by all)
select period_label, cohort_age, count(distinct customer_id_std) as customers,
    coalesce(sum(total_num), 0)::decimal(22, 2) as revenue, coalesce(any_value(items), 0)::bigint as items_total,
    if(customers > 0, revenue::double / customers, 0) as rev_per_customer,
    if(customers > 0, items_total / customers, 0) as items_per_customer
from grid
left join (select *, months_since_cohort as cohort_age from @period_sales) using (period_label, cohort_age)
left join lines using (period_label, cohort_age)
group by period_label, cohort_age
