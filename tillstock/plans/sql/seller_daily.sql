select day, seller, sum(case when is_sale then net else -net end)::decimal(18, 2) as net_sales
from classified_orders
where is_sale or is_return
group by day, seller
having bool_or(is_sale)
