with earning as (
    select product, sum(revenue)::decimal(18, 2) as net_revenue
    from signed_outflow
    where product is not null
    group by product
    having net_revenue > 0
),
ranked as (
    select
        *,
        row_number() over best_first as place,
        sum(net_revenue) over best_first as so_far,
        sum(net_revenue) over () as overall
    from earning
    window best_first as (order by net_revenue desc, product)
)
select
    product,
    net_revenue,
    place,
    so_far::double / overall::double as cumulative_share,
    case when (so_far - net_revenue) * 100 < overall * 80 then 'A'
        when (so_far - net_revenue) * 100 < overall * 95 then 'B'
        else 'C' end as abc_class
from ranked
