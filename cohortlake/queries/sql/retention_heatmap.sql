with young as (
    select cohort_month, months_since_cohort as cohort_age, customer_id_std
    from @purchases
    where months_since_cohort between 0 and 6
),
grid as (select cohort_month, unnest(range(7))::int as cohort_age from (select distinct cohort_month from young)),
cells as (
    select cohort_month, cohort_age, count(distinct customer_id_std) as customers
    from grid left join young using (cohort_month, cohort_age)
    group by all
)
select *, customers / greatest(first(customers) over (partition by cohort_month order by cohort_age), 1) as retention
from cells
