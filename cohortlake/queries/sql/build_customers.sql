with candidates as (
    select @account(customer_id) as customer_id_std, customer_id as customer_id_raw,
        nullif(@trim(customer_name), '') as customer_name, @store_by_id(store_id) as store_std,
        @time(signed_up_date)::date as signed_up_date, @whole(route_no) as route_no,
        coalesce(business_id, '') != '' as is_business, 'CC_2025' as source_system,
        case when @trim(phone) not in ('', '0', '00', '000000', '00000000') then @trim(phone) end as phone,
        nullif(lower(@trim(email)), '') as email
    from customer_export
    union all
    select customer_id_std,
        first(case when regexp_full_match(customer_id, '[0-9]{1,18}') then customer_id::bigint end order by line_no),
        first(customer_name order by line_no) filter (where customer_name is not null),
        'Maple Wharf', min(@time(placed))::date, 0, false, 'Legacy', null, null
    from @legacy_rows
    where customer_id_std is not null
    group by customer_id_std
)
select customer_id_std, customer_id_raw, customer_name, store_std, signed_up_date,
    date_trunc('month', signed_up_date)::date as cohort_month, route_no, is_business, source_system, phone, email
from candidates
qualify row_number() over (partition by customer_id_std order by source_system, customer_id_raw) = 1
