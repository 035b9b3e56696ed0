with periods as (
    select
        grain,
        date_trunc(grain, day)::date as period_start,
        sum(net)::decimal(18, 2) as net,
        sum(items)::decimal(18, 3) as items,
        sum(orders)::bigint as orders,
        sum(discount)::decimal(18, 2) as discount,
        sum(surcharge)::decimal(18, 2) as surcharge,
        sum(gross)::decimal(18, 2) as gross,
        sum("returns")::decimal(18, 2) as "returns",
        sum(credit)::decimal(18, 2) as credit
    from (select *, unnest(['week', 'month']) as grain from daily_detail where day is not null)
    group by all
)
select
    p.*,
    case when p.orders = 0 then 0 else p.net::double / p.orders end as avg_order,
    earlier.net as previous_net
from periods p
left join periods earlier
    on earlier.grain = p.grain
    and earlier.period_start = p.period_start - ('1 ' || p.grain)::interval
