with metrics as (
    select *, (left(period_label, 4)::int - 1) || substr(period_label, 5) as year_ago_label
    from @core_metrics
    where metric in ('customers', 'items_total', 'revenue', 'stops')
)
select m.*, coalesce(case metric when 'customers' then customers when 'items_total' then items_total
    when 'revenue' then revenue else stops end, 0)::double as prior_value
from metrics m left join @period_totals t on t.period_label = m.year_ago_label
