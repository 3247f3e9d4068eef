select any_value(f) filter (where period_label = '2026-01') as now,
    any_value(f) filter (where period_label = '2025-12') as earlier,
    any_value(f) filter (where period_label = '2025-01') as year_ago
from @signal_figures f
