select
    product,
    week_start,
    coalesce(sum(quantity) filter (day - week_start between 0 and 6), 0)::decimal(18, 3) as actual,
    7 * (sum(quantity) filter (day < date '2025-11-03'))::double / (date '2025-11-03' - min(day))
        as baseline
from (select *, date '2025-11-03' + unnest([0, 7, 14, 21]) as week_start from outflow_movements)
where kind = 'VENDA' and quantity > 0 and product is not null
group by product, week_start
having min(day) < date '2025-11-03'
