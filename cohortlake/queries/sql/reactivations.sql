with comebacks as (
    select customer_id_std, order_cohort_month as first_day
    from (select distinct customer_id_std, order_cohort_month from @purchases where is_earned)
    qualify lag(first_day) over (partition by customer_id_std order by first_day) + interval 3 month <= first_day
)
select period_label, count(customer_id_std) as reactivated_customers
from @available_months left join comebacks using (first_day)
group by period_label
