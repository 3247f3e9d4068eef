select grain, period_label, count(*) filter (where has_delivery) as deliveries,
    count(*) filter (where has_pickup) as pickups, deliveries + pickups as stops,
    sum(if(has_delivery, pieces, 0))::bigint as items_delivered,
    sum(if(has_delivery, total_num, 0))::decimal(22, 2) as delivery_revenue,
    if(sum(total_num) > 0, delivery_revenue::double / sum(total_num), 0) as delivery_revenue_share,
    if(stops > 0, deliveries / stops, 0) as delivery_rate,
    if(deliveries > 0, delivery_revenue::double / deliveries, 0) as rev_per_delivery
from @period_sales semi join @available_periods using (grain, period_label)
group by grain, period_label
