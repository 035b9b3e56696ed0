select
    variant, product, group_name, brand, balance, cost_value, last_sale_day,
    (date '2025-12-31' - last_sale_day)::int as idle_days
from stock_by_variant
left join (
    select variant, max(day) as last_sale_day
    from outflow_movements
    where kind = 'VENDA' and quantity > 0
    group by all
) using (variant)
where balance > 0 and coalesce(last_sale_day < date '2025-07-01', true)
