select
    day, product, group_name, subgroup, brand,
    case when kind = 'VENDA' then 1 else -1 end as direction,
    direction * quantity as units,
    direction * revenue as revenue,
    direction * cost as cost,
    direction * profit as profit
from outflow_by_variant
