select name_key, @account(min(customer_id)) as customer_id_std, count(*) as accounts
from (select @name_key(customer_name) as name_key, customer_id from customer_export)
where name_key != ''
group by name_key
