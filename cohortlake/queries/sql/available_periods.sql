with periods as (
    select grain, period_label, date_trunc(if(grain = 'monthly', 'month', 'week'), min(earned_date))::date as first_day,
        if(grain = 'monthly', last_day(first_day), first_day + 6) as last_day, count(*) as sale_rows
    from @period_sales
    group by grain, period_label
)
select *, lag(period_label) over (partition by grain order by period_label) as prior_label
from periods
where last_day < date '2026-02-18'
