select order_id_std, customer_id_std, store_std, placed, earned, total_num, paid, collections, 'kept' as outcome
from @exported_orders anti join @newest_order_versions using (order_id_std)
union all
select order_id_std, customer_id_std, store_std, placed, earned, total_num, paid, collections,
    if(order_id_std in (select order_id_std from @exported_orders), 'updated', 'inserted')
from @newest_order_versions
