select
    product,
    ln(1 + count(*) filter (kind = 'VENDA')) as log_sales,
    avg((kind = 'DEVOLUCAO')::int) as return_share,
    (date '2025-12-31' - max(day) filter (kind = 'VENDA'))::int as idle_days
from outflow_movements
where quantity > 0 and day is not null and product is not null
group by product
having bool_or(kind = 'VENDA')
