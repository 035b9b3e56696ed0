with listed as (
    select *, code = min(code) over (partition by product) as owns from product_valuation
),
sold as (
    select product, sum(case when kind = 'VENDA' then quantity else -quantity end) as units
    from outflow_movements
    group by all
),
held as (select product, sum(balance) as balance from variants_on_hand group by all)
select
    status,
    level,
    count(*) as products,
    coalesce(sum(listed.cost_value), 0)::decimal(18, 2) as cost_value,
    coalesce(sum(units) filter (owns), 0)::decimal(18, 3) as net_sold,
    coalesce(sum(balance) filter (owns), 0)::decimal(18, 3) as on_hand,
    case when net_sold > 0 then net_sold::double / (net_sold + on_hand)::double
        else 0 end as sell_through
from listed
left join sold using (product)
left join held using (product)
group by status, level
