select * exclude (month_end, monetary) from @rfm_scores_by_month where month_end = date '2026-01-31'
