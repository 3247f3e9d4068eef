with changes as (
    select *, lag(metric_value) over (partition by grain, metric order by period_label) as prior_value,
        100 * (metric_value - prior_value) / nullif(abs(prior_value), 0) as change_pct
    from @core_metrics
)
select *, case when round(change_pct, 10) > 0.5 then 'up' when round(change_pct, 10) < -0.5 then 'down'
    when change_pct is not null then 'flat' end as direction
from changes
