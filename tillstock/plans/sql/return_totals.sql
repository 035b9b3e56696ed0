select *, (gross - discount + surcharge)::decimal(18, 2) as net
from (
    select
        count(*) filter (is_return) as orders,
        coalesce(sum(gross) filter (is_return), 0)::decimal(18, 2) as gross,
        coalesce(sum(discount) filter (is_return), 0)::decimal(18, 2) as discount,
        coalesce(sum(surcharge) filter (status = 'PEDIDO DE VENDA'), 0)::decimal(18, 2) as surcharge
    from classified_orders
)
