select * from @order_rows where store_std is not null
