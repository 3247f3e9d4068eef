select unnest(['monthly', 'weekly']) as grain,
    unnest([strftime(earned_date, '%Y-%m'), strftime(earned_date, '%G-W%V')]) as period_label, *
from @build_sales
where earned_date >= date '2023-01-01'
