select grain, period_label, customers, subscribers, customers - subscribers as client_count,
    items_total, items_total - items_sub as items_client, items_sub,
    revenue, (revenue - rev_sub)::decimal(22, 2) as rev_client, rev_sub, deliveries, pickups, stops,
    if(items_total > 0, revenue::double / items_total, 0) as avg_order_value
from @period_totals semi join @available_periods using (grain, period_label)
