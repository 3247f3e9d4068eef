with lives as (
    select max(months_since_cohort) + 1 as lifespan, sum(total_num)::double / nullif(lifespan, 0) as rate
    from @purchases
    where months_since_cohort is not null
    group by customer_id_std
)
select count(*) as customers, coalesce(avg(rate), 0) as avg_monthly_revenue,
    if(count(rate) > 0, avg(lifespan), 0) as avg_lifespan, avg_monthly_revenue * avg_lifespan as simple_clv
from lives
