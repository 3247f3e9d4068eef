select customer_id_std, count(*) as earned_rows, sum(total_num)::decimal(22, 2) as revenue,
    100 * count(*) / (select count(earned_date) from @build_sales) as earned_pct,
    if(customer_id_std in (select customer_id_std from @build_customers), 'no_signup_date', 'unknown_customer') as cause
from @build_sales
where is_earned and cohort_month is null
group by customer_id_std
