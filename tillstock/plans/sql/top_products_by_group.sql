select
    month_start,
    group_name,
    (row_number() over (partition by month_start, group_name order by profit desc, product))::int
        as place,
    product, units, revenue, profit
from (
    select
        date_trunc('month', day)::date as month_start,
        group_name,
        product,
        sum(units)::decimal(18, 3) as units,
        sum(revenue)::decimal(18, 2) as revenue,
        sum(profit)::decimal(18, 2) as profit
    from signed_outflow
    where product is not null
    group by all
)
qualify place <= 10
