select grain, period_label,
    count(processing_days) as processed_rows, coalesce(avg(processing_days), 0) as avg_processing_days,
    count(time_in_store_days) as collected_rows, coalesce(avg(time_in_store_days), 0) as avg_time_in_store_days
from @period_sales semi join @available_periods using (grain, period_label)
group by all
