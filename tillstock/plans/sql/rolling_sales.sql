with calendar as (
    select unnest(generate_series(min(day), max(day), interval 1 day))::date as day
    from classified_orders
),
days as (
    select c.day, coalesce(sum(o.net), 0)::decimal(18, 2) as net
    from calendar c
    left join classified_orders o on o.day = c.day and o.is_sale
    group by c.day
)
select
    day,
    net,
    (sum(net) over (order by day rows 6 preceding))::decimal(18, 2) as net_7d,
    (sum(net) over (order by day rows 27 preceding))::decimal(18, 2) as net_28d,
    (sum(net) over (partition by last_day(day) order by day))::decimal(18, 2) as net_month_to_date,
    lag(net, 364) over (order by day) as net_year_ago
from days
