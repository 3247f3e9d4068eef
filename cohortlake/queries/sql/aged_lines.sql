select period_label, quantity, months_since_cohort as age
from @period_lines left join (select distinct order_id_std, months_since_cohort from @build_sales) using (order_id_std)
