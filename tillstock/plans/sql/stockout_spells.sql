with closings as (
    select variant, day, sum(sum(delta)) over (partition by variant order by day) as closing
    from stock_movements
    where day is not null
    group by variant, day
)
select
    variant,
    day as start_day,
    min(case when closing > 0 then day end) over (
        partition by variant order by day rows between 1 following and unbounded following
    ) as end_day,
    (end_day - day)::int as days_out
from closings
qualify closing <= 0 and lag(closing) over (partition by variant order by day) > 0
