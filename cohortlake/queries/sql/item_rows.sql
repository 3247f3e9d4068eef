with cells as (
    select *, @store_by_id(store_id) as store_std, @squeeze(item_name) || @squeeze(section_name) as product,
        @squeeze(section_name) as price_list
    from item_export
)
select 'CC_2025' as source_system, store_std, @account(customer_id) as customer_id_std,
    left(store_std, 1) || '-' || @pad5(order_id) as order_id_std,
    @time(placed)::date as item_date, date_trunc('month', item_date)::date as item_cohort_month,
    item_name, section_name, @whole(quantity) as quantity, @money(total) as total, @whole(express) != 0 as express,
    case when regexp_matches(product, 'kandura|kandoora|thobe|abaya|sheyla|shayla|hijab|ghutra|jalabeya')
            then 'Traditional Wear'
        when regexp_matches(product, 'duvet|comforter|sheet|pillow|towel|curtain|tablecloth') then 'Home Linens'
        when regexp_matches(product, 'uniform|suit|blazer|jacket|shirt|blouse|top|polo|pant|trouser')
            then 'Professional Wear'
        when regexp_matches(product, 'shoe|carpet|tailor|alteration') then 'Extras'
        else 'Others' end as item_category,
    case when contains(price_list, 'drycle') then 'Dry Cleaning'
        when regexp_matches(price_list, 'wash|laund') then 'Wash & Press'
        when regexp_matches(price_list, 'press|iron') then 'Press Only'
        else 'Other Service' end as service_type
from cells
