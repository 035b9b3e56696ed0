select day, seller, net_sales
from (select * from seller_daily union all by name select * from clean_seller_sheet)
qualify row_number() over (partition by day, seller order by line_number desc nulls first) = 1
