with sides as (
    select grain, period_label, route_category, count(distinct customer_id_std) as customers,
        sum(if(has_delivery, pieces, 0))::bigint as items_delivered,
        count(*) filter (where has_delivery) + count(*) filter (where has_pickup) as stops,
        coalesce(sum(total_num), 0)::decimal(22, 2) as revenue
    from (select grain, period_label, unnest(['Inside', 'Outer']) as route_category from @available_periods)
    left join @period_sales using (grain, period_label, route_category)
    group by all
)
select *,
    100 * customers / if(sum(customers) over period > 0, sum(customers) over period, 1) as customers_pct,
    100 * items_delivered / if(sum(items_delivered) over period > 0, sum(items_delivered) over period, 1) as items_pct,
    100 * stops / if(sum(stops) over period > 0, sum(stops) over period, 1) as stops_pct,
    100 * revenue::double / if(sum(revenue) over period > 0, sum(revenue) over period, 1) as revenue_pct
from sides
window period as (partition by grain, period_label)
