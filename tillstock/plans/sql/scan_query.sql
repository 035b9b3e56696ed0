select
    status,
    case when is_sale then 'sale' when is_return then 'return' else 'other' end as category,
    count(*) as orders,
    sum(net)::decimal(18, 2) as amount,
    count(*) / (sum(count(*)) over ())::double as order_share
from classified_orders
group by status, is_sale, is_return
