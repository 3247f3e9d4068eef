select * from order_downloads
where ends_with(file_name, '.csv') and contains(file_name, 'CC-') and not starts_with(file_name, 'Excel_')
    and file_name ilike '%orders%'
