with texts as (
    select cell, @time(cell) as parsed, @trim(cell) as bare, count(*) as cells
    from @date_cells
    where cell is not null
    group by cell
)
select cell as raw_text, parsed,
    case when bare in ('', 'nan', 'None') then 'blank' when parsed is null then 'unreadable'
        when regexp_full_match(bare, '[0-9.]+') then 'serial'
        when regexp_matches(bare, '[A-Za-z]') then if(length(bare) > 11, 'named_time', 'named_date')
        else if(length(bare) > 10, 'iso_time', 'iso_date') end as text_form,
    cells
from texts
