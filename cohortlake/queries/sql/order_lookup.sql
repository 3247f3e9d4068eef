select distinct order_id_std, is_subscription_service from @build_sales
