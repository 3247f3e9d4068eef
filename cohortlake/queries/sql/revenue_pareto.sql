with spent as (
    select period_label, customer_id_std, customer_name, sum(total_num)::decimal(22, 2) as revenue
    from @available_months join @period_sales using (period_label) join @build_customers using (customer_id_std)
    group by all
)
select *, row_number() over ranking as revenue_rank,
    100 * (sum(revenue) over ranking)::double / nullif(sum(revenue) over (partition by period_label), 0)
        as cumulative_pct
from spent
window ranking as (partition by period_label order by revenue desc, customer_id_std)
