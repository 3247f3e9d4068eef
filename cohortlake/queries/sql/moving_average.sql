select *, avg(metric_value) over recent as moving_avg, count(*) over recent::int as periods_used
from @core_metrics
where metric in ('customers', 'items_total', 'revenue', 'stops')
window recent as (partition by grain, metric order by period_label rows 2 preceding)
