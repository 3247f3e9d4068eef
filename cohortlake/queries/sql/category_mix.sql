with grid as (
    select grain, period_label, unnest([1, 2, 3, 4, 5]) as listed,
        unnest(['Professional Wear', 'Traditional Wear', 'Home Linens', 'Extras', 'Others']) as item_category
    from @available_periods
),
mix as (
    select grain, period_label, item_category, listed, coalesce(sum(quantity), 0)::bigint as items_total,
        coalesce(sum(total), 0)::decimal(22, 2) as revenue, sum(if(express, quantity, 0))::bigint as express_items
    from grid left join @period_lines using (grain, period_label, item_category)
    group by all
)
select * exclude (listed), row_number() over (period order by items_total desc, listed)::int as category_rank,
    if(sum(items_total) over period > 0, sum(express_items) over period / sum(items_total) over period, 0)
        as period_express_share
from mix
window period as (partition by grain, period_label)
