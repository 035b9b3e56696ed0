select
    seq, variant, day, delta,
    (sum(delta) over (partition by variant order by day nulls first, seq))::decimal(18, 3)
        as running_balance
from stock_movements
