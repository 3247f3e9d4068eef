with figures as (
    select period_label, first_day, prior_label, unnest(['customers', 'items_total', 'revenue', 'stops']) as metric,
        unnest([payers, items_total, round(revenue)::bigint, stops]) as figure
    from @period_totals join @available_months using (period_label)
)
select c.period_label, c.metric, c.figure as current_value, p.figure as prior_value, y.figure as year_ago_value,
    (round_even(1000 * (c.figure - p.figure) / nullif(p.figure, 0), 0) / 10)::decimal(22, 1) as mom_pct,
    (round_even(1000 * (c.figure - y.figure) / nullif(y.figure, 0), 0) / 10)::decimal(22, 1) as yoy_pct
from figures c
left join figures p on p.metric = c.metric and p.period_label = c.prior_label
left join figures y on y.metric = c.metric and y.first_day = c.first_day - interval 1 year
where c.period_label = (select max(period_label) from figures)
