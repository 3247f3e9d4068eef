select * exclude (grain, first_day, recency),
    case when revenue_vs_prior > 2 then 'positive' when revenue_vs_prior < -2 then 'negative'
        when revenue_vs_prior is not null then 'neutral' end as revenue_trend
from @period_kpis
where grain = 'weekly' and recency <= 13
