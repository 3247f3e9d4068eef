select unnest(['monthly', 'weekly']) as grain,
    unnest([strftime(item_date, '%Y-%m'), strftime(item_date, '%G-W%V')]) as period_label, *
from @build_items
where item_date >= date '2023-01-01'
