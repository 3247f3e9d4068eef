-- A value reaches the interpolated percentile exactly when it reaches the value at the next whole position.
with edges as (
    select order_cohort_month, (4 * (count(*) - 1) + 4) // 5 + 1 as place,
        list(monthly_revenue order by monthly_revenue)[place] as spend,
        list(monthly_items order by monthly_items)[place] as volume
    from @build_customer_quality
    group by order_cohort_month
)
select period_label, count(customer_id_std) as active_customers,
    count(*) filter (where is_multi_service) as multi_service,
    coalesce(quantile_cont(monthly_revenue::double, 0.8), 0) as spend_threshold,
    coalesce(quantile_cont(monthly_items::double, 0.8), 0) as volume_threshold,
    sum(if(monthly_revenue >= spend, monthly_revenue, 0))::decimal(22, 2) as top_spend_revenue,
    sum(if(monthly_items >= volume, monthly_revenue, 0))::decimal(22, 2) as top_volume_revenue,
    if(sum(monthly_revenue) > 0, top_spend_revenue::double / sum(monthly_revenue), 0) as spend_share,
    if(sum(monthly_revenue) > 0, top_volume_revenue::double / sum(monthly_revenue), 0) as volume_share
from @available_months
left join (@build_customer_quality join edges using (order_cohort_month)) on order_cohort_month = first_day
group by period_label
