with entries(period_label, report_section, entry, figure) as (
    select period_label, 'executive', metric, metric_value from @core_metrics
    where metric in (
        'customers', 'items_total', 'revenue', 'stops', 'client_count', 'subscribers', 'rev_client', 'rev_sub'
    )
    union all
    select period_label, 'change', metric, change_pct from @period_over_period
    where metric in ('customers', 'items_total', 'revenue', 'stops')
    union all
    select period_label, 'prior_year', metric, prior_value from @year_over_year where metric != 'stops'
    union all
    select period_label, 'acquisition',
        unnest(['new_customers', 'existing_customers', 'new_revenue', 'existing_revenue']),
        unnest([new_customers, existing_customers, new_revenue, existing_revenue])
    from @new_vs_existing
    union all
    select '2026-01', unnest(['rfm_customers', 'rfm_revenue']), segment, unnest([customers, revenue]) from @rfm_segments
    union all
    select period_label, 'logistics', unnest(['stops', 'deliveries', 'pickups', 'items_delivered', 'rev_per_delivery']),
        unnest([stops, deliveries, pickups, items_delivered, rev_per_delivery])
    from @logistics_measures
    union all
    select period_label, unnest(['geo_stops', 'geo_revenue']), route_category, unnest([stops, revenue]) from @geo_split
    union all
    select period_label, 'categories', item_category, items_total from @category_mix
    union all
    select period_label, 'collections',
        unnest(['revenue', 'collections', 'collection_rate', 'stripe', 'terminal', 'cash', 'avg_days_to_payment']),
        unnest([revenue, collections, collection_rate, stripe, terminal, cash, avg_days_to_payment])
    from @payment_measures
    union all
    select '2026-01', 'outstanding', unnest(['order_count', 'amount']), unnest([order_count, amount])
    from @outstanding_summary
)
select report_section, entry, figure
from entries semi join @available_months using (period_label)
where period_label = '2026-01'
