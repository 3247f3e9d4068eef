with recursive contacts as (
    select customer_id_std as id, 'email ' || email as contact from @build_customers
    union all
    select customer_id_std, 'phone ' || @digits(phone) from @build_customers where length(@digits(phone)) >= 7
    union all
    select customer_id_std, 'name ' || name_key from @customer_name_lookup
    union all
    select c.customer_id_std, 'name ' || name_key
    from @build_customers c join @customer_name_lookup on name_key = @name_key(customer_name)
    where source_system = 'Legacy'
),
links as (select a.id as here, b.id as there from contacts a join contacts b using (contact) where a.id != b.id),
reach(id, other) as (
    select customer_id_std, customer_id_std from @build_customers
    union
    select id, there from reach join links on here = other
)
select customer_id_std, group_id, count(*) over (partition by group_id) as group_size,
    min(cohort_month) over (partition by group_id) as group_cohort_month
from @build_customers join (select id, min(other) as group_id from reach group by id) on id = customer_id_std
