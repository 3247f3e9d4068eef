with downloads as (
    select 'prior' as download, customer_id, customer_name, store_id, signed_up_date, route_no, business_id
    from customer_export_prior
    union all
    select 'current', customer_id, customer_name, store_id, signed_up_date, route_no, business_id from customer_export
), versions as (
    select customer_id, nullif(@trim(customer_name), '') as customer_name, @store_by_id(store_id) as store_std,
        @time(signed_up_date)::date as signed_up_date, @whole(route_no) as route_no,
        coalesce(business_id != '', false) as is_business,
        bool_or(download = 'prior') as was_listed, bool_or(download = 'current') as is_listed
    from downloads
    group by 1, 2, 3, 4, 5, 6
)
select customer_id, if(was_listed, date '2025-12-15', date '2026-02-18') as valid_from,
    case when not is_listed then date '2026-02-18' end as valid_to,
    case when is_listed then null
        when customer_id in (select customer_id from customer_export) then 'changed' else 'removed' end as end_reason,
    customer_name, store_std, signed_up_date, route_no, is_business
from versions
