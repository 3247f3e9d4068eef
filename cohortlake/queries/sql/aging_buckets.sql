select case when days_outstanding <= 30 then '0-30 days' when days_outstanding <= 60 then '31-60 days'
        when days_outstanding <= 90 then '61-90 days' else '90+ days' end as age_bucket,
    count(*) as order_count, sum(total_num)::decimal(22, 2) as amount
from @unpaid_sales
group by 1
