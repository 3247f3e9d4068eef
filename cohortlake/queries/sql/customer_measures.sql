with newcomers as (
    select grain, period_label,
        count(distinct customer_id_std) filter (where transaction_type != 'Invoice Payment' and months_since_cohort = 0)
            as new_customers
    from @period_sales
    group by all
)
select grain, period_label, customers, subscribers, client_count, new_customers,
    if(customers > 0, new_customers / customers, 0) as new_customer_share,
    if(customers > 0, items_total / customers, 0) as items_per_customer,
    if(subscribers > 0, items_sub / subscribers, 0) as items_per_subscriber,
    if(client_count > 0, items_client / client_count, 0) as items_per_client,
    if(items_total > 0, items_sub / items_total, 0) as sub_items_share,
    if(customers > 0, revenue::double / customers, 0) as rev_per_customer,
    if(subscribers > 0, rev_sub::double / subscribers, 0) as rev_per_subscriber,
    if(client_count > 0, rev_client::double / client_count, 0) as rev_per_client
from @core_measures join newcomers using (grain, period_label)
