select table_name, row_count, amount from @sync_database
