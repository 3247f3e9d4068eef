with today as (select max(file_modified)::date as t from order_downloads),
days as (
    select t, unnest(generate_series(date '2023-01-01', last_day(t + interval 3 month), interval 1 day))::date as d
    from today
)
select d as calendar_date, year(d)::int as year_no, quarter(d)::int as quarter_no, month(d)::int as month_no,
    day(d)::int as day_no, dayofyear(d)::int as day_of_year,
    date_trunc('month', d)::date as month_start, date_trunc('quarter', d)::date as quarter_start,
    isoyear(d)::int as iso_year, week(d)::int as iso_week,
    strftime(d, '%Y-%m') as year_month, year(d) || '-Q' || quarter(d) as year_quarter,
    strftime(d, '%G-W%V') as iso_week_label,
    monthname(d) as month_name, dayname(d) as day_name, monthname(d)[:3] as month_short, dayname(d)[:3] as day_short,
    isodow(d)::int as day_of_week, isodow(d) > 5 as is_weekend, isodow(d) <= 5 as is_weekday,
    day(d) = 1 as is_month_start, d = last_day(d) as is_month_end,
    isodow(d) = 1 as is_week_start, isodow(d) = 7 as is_week_end,
    last_day(d) = last_day(t) as is_current_month,
    year(d) = year(t) and quarter(d) = quarter(t) as is_current_quarter,
    year(d) = year(t) as is_current_year, yearweek(d) = yearweek(t) as is_current_week
from days
