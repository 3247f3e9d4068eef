select * exclude (month_end) from @rfm_by_month where month_end = date '2026-01-31'
