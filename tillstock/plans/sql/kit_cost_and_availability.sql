select
    kit,
    count(*) as leaves,
    count(*) filter (coalesce(preco_cust, 0) <= 0) as unpriced_leaves,
    coalesce(sum(quantity * preco_cust::double) filter (preco_cust > 0), 0) as rolled_cost,
    min(coalesce(units, 0)::double / quantity) as buildable
from kit_explosion
left join produtos on codigo = leaf
left join (
    select product, greatest(sum(delta), 0) as units from stock_movements group by all
) on product = referencia
group by kit
