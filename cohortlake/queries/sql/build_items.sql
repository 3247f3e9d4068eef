select *, coalesce(customer_id_std in (select customer_id_std from @business_accounts), false) as is_business
from @item_rows
where store_std is not null
