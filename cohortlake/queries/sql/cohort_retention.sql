select m.period_label, m.prior_label,
    case when m0.customers > 0 then m1.customers / m0.customers end as customer_retention,
    case when m0.items_total > 0 then m1.items_total / m0.items_total end as item_retention,
    case when m0.revenue > 0 then m1.revenue::double / m0.revenue end as revenue_retention
from @available_months m
join @cohort_age_measures m1 on m1.period_label = m.period_label and m1.cohort_age = 1
left join @cohort_age_measures m0 on m0.period_label = m.prior_label and m0.cohort_age = 0
