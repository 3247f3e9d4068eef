select table_name, unnest(['csv', 'parquet']) as file_format, row_count, first_date, last_date, amount
from @table_totals
