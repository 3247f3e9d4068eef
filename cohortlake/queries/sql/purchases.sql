select * from @build_sales where transaction_type != 'Invoice Payment'
