select * from @conform_orders where source_system = 'CC_2025' and order_id_std is not null
