with grid as (
    select grain, period_label, unnest(['Wash & Press', 'Dry Cleaning', 'Press Only', 'Other Service']) as service_type
    from @available_periods
)
select grain, period_label, service_type, coalesce(sum(quantity), 0)::bigint as items_total,
    coalesce(sum(total), 0)::decimal(22, 2) as revenue
from grid left join @period_lines using (grain, period_label, service_type)
group by all
