with month_ends as (
    select last_day(date '2024-01-01' + to_months(later::int)) as month_end from range(24) r(later)
)
select
    variant,
    month_end,
    coalesce(sum(delta) filter (last_day(day) = month_end), 0)::decimal(18, 3) as month_delta,
    greatest(sum(delta), 0)::decimal(18, 3) as balance
from stock_movements
join month_ends on coalesce(day, date '0001-01-01') <= month_end
group by all
