select
    date_trunc('hour', sold_at) - to_hours(back) as window_start,
    window_start + interval 3 hours as window_end,
    count(*) as orders,
    sum(net)::decimal(18, 2) as net
from (select *, unnest([0, 1, 2]) as back from classified_orders)
where is_sale and sold_at is not null
group by all
