select period_label, payers as customers, sale_rows, revenue, stops,
    (select coalesce(string_agg(rule_id, ',' order by feed_position), '')
        from @insight_feed i where i.period_label = t.period_label) as signals
from @period_totals t
where period_label in ('2025-12', '2026-01') and sale_rows > 0 and exists (from @insight_feed where grain = 'monthly')
