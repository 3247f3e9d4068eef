select month_end, customer_id_std, (month_end - max(earned_date))::int as recency,
    count(distinct order_id_std) as frequency, sum(total_num)::decimal(22, 2) as monetary
from (select unnest([date '2025-10-31', date '2026-01-31']) as month_end)
join @purchases on earned_date between month_end + 1 - interval 7 month and month_end
group by month_end, customer_id_std
having monetary > 0
