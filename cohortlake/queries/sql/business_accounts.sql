select @account(customer_id) as customer_id_std from customer_export where business_id != ''
