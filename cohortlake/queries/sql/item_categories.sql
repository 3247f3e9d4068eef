select coalesce(item_name, '') as item_name, coalesce(section_name, '') as section_name, item_category, service_type,
    count(*) as line_count
from @item_rows
group by all
