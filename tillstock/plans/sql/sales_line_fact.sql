with priced as (
    select
        m.*,
        quantity::decimal(19, 3) * greatest(unit_price, 0) as takings,
        quantity::decimal(19, 3) * greatest(unit_cost, 0) as outlay,
        (case when takings % 0.02 = 0.005 then trunc(takings, 2)
            else round(takings, 2) end)::decimal(18, 2) as list_value,
        (case when outlay % 0.02 = 0.005 then trunc(outlay, 2)
            else round(outlay, 2) end)::decimal(18, 2) as cost
    from outflow_movements m
    left join first_prices using (product)
    where kind = 'VENDA' and quantity > 0
),
nets as (
    select order_number, (sum(net) * 100)::hugeint as net_cents
    from classified_orders
    where is_sale
    group by all
),
weighed as (
    select
        *,
        if(max(list_value) over (partition by order_number) = 0, 1, list_value * 100)::hugeint
            as weight
    from priced
    left join nets using (order_number)
),
shared as (
    select
        *,
        abs(net_cents) * weight // sum(weight) over (partition by order_number) as cents,
        abs(net_cents) * weight % sum(weight) over (partition by order_number) as remainder
    from weighed
),
settled as (
    select
        *,
        row_number() over (partition by order_number order by remainder desc, seq)
            <= abs(net_cents) - sum(cents) over (partition by order_number) as gets_a_cent
    from shared
)
select
    seq, order_number, day, store, variant, quantity, list_value, cost,
    ((sign(net_cents) * (cents + gets_a_cent::int))::bigint * 0.01)::decimal(18, 2) as revenue,
    (revenue - cost)::decimal(18, 2) as profit
from settled
