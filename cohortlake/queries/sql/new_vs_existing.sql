select period_label,
    count(distinct customer_id_std) filter (where transaction_type != 'Invoice Payment' and months_since_cohort = 0)
        as new_customers,
    count(distinct customer_id_std) filter (where transaction_type != 'Invoice Payment') - new_customers
        as existing_customers,
    sum(if(months_since_cohort = 0, total_num, 0))::decimal(22, 2) as new_revenue,
    sum(if(months_since_cohort > 0, total_num, 0))::decimal(22, 2) as existing_revenue,
    coalesce(any_value(of_new), 0)::bigint as new_items, coalesce(any_value(of_existing), 0)::bigint as existing_items
from @available_months join @period_sales using (period_label)
left join (
    select period_label, sum(quantity) filter (where age = 0) as of_new,
        sum(quantity) filter (where age > 0 or age is null) as of_existing
    from @aged_lines
    group by period_label
) using (period_label)
group by period_label
