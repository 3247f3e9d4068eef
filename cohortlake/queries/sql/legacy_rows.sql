select *,
    case when regexp_matches(@trim(customer_id), '^(MW|CC)-') then @trim(customer_id)
        else 'MW-' || @pad4(customer_id) end as customer_id_std
from legacy_archive
