-- Beyond their common start and end, texts one edit apart have at most one code point left.
with payers as (
    select name_key, count(*) as invoice_rows, sum(amount)::decimal(22, 2) as amount
    from @invoice_rows
    where name_key != '' and customer_id_std is null
    group by name_key
),
near as (
    select p.name_key, n.customer_id_std
    from payers p join @customer_name_lookup n
        on abs(length(p.name_key) - length(n.name_key)) <= 1 and levenshtein(p.name_key, n.name_key) <= 4
    where list_bool_or([
        left(p.name_key, i) = left(n.name_key, i)
            and right(p.name_key, greatest(length(p.name_key), length(n.name_key)) - i - 1)
                = right(n.name_key, greatest(length(p.name_key), length(n.name_key)) - i - 1)
        for i in range(greatest(length(p.name_key), length(n.name_key)))
    ])
)
select p.*, count(customer_id_std) as candidates, min(customer_id_std) as suggested_id
from payers p left join near using (name_key)
group by all
