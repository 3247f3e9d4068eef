with newcomers as (
    select strftime(first_sale, '%G-W%V') as period_label, count(*) as new_customers
    from (select min(earned_date) as first_sale from @build_sales group by customer_id_std)
    where first_sale >= date '2023-01-01'
    group by 1
),
figures as (
    select period_label, prior_label, unnest(['new_customers', 'items_total', 'revenue', 'stops']) as metric,
        unnest([coalesce(new_customers, 0), items_total, round(revenue)::bigint, stops]) as figure
    from @period_totals join @available_periods using (grain, period_label) left join newcomers using (period_label)
    where grain = 'weekly'
)
select c.period_label, c.metric, c.figure as current_value, p.figure as prior_value,
    (round_even(1000 * (c.figure - p.figure) / nullif(p.figure, 0), 0) / 10)::decimal(22, 1) as wow_pct
from figures c left join figures p on p.metric = c.metric and p.period_label = c.prior_label
where c.period_label = (select max(period_label) from figures)
