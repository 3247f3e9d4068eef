select grain, period_label, sum(total_num)::decimal(22, 2) as revenue,
    sum(s.collections)::decimal(22, 2) as collections,
    sum(if(payment_type_std = 'Stripe', s.collections, 0))::decimal(22, 2) as stripe,
    sum(if(payment_type_std = 'Terminal', s.collections, 0))::decimal(22, 2) as terminal,
    sum(if(payment_type_std = 'Cash', s.collections, 0))::decimal(22, 2) as cash,
    if(revenue > 0, sum(s.collections)::double / revenue, 0) as collection_rate,
    coalesce(avg(days_to_payment), 0) as avg_days_to_payment
from @period_sales s semi join @available_periods using (grain, period_label)
group by grain, period_label
