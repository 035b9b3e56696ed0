select
    store,
    variant,
    sum(delta)::decimal(18, 3) as net_units,
    greatest(sum(delta), 0)::decimal(18, 3) as balance,
    greatest(sum(sum(delta)) over (partition by variant), 0)::decimal(18, 3) as pooled_balance
from stock_movements
group by store, variant
