select * from @genuine_downloads
qualify rank() over (order by file_modified desc, file_name desc) = 1
