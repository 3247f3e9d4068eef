select order_id_std, file_modified, line_no, customer_id_std, earned, total_num, paid, collections, versions
from @newest_order_versions
