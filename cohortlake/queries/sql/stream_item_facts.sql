select coalesce(strftime(item_cohort_month, '%Y-%m'), 'unknown') as month_label, store_std, item_category, service_type,
    count(*) as line_count, count(*) filter (where is_business) as business_lines,
    sum(quantity)::bigint as items_total, sum(total)::decimal(22, 2) as revenue
from @build_items
group by all
