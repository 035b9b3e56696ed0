with balances as (
    select variant, greatest(sum(delta), 0)::decimal(18, 3) as balance
    from stock_movements group by all
),
sales as (
    select variant, sum(case when kind = 'VENDA' then quantity else -quantity end) as units
    from outflow_movements
    where day between date '2025-10-03' and date '2025-12-31'
    group by all
)
select
    variant,
    balance,
    coalesce(units, 0)::decimal(18, 3) as net_sold,
    case when units > 0 then 90 * balance::double / units::double end as days_of_cover,
    case when units > 0 then units::double / (units + balance)::double else 0 end as sell_through
from balances
left join sales using (variant)
