select *, (date '2026-02-18' - placed_date)::int as days_outstanding
from @build_sales
where source_system = 'CC_2025' and is_earned and not paid
