with amounts as (
    select group_name, brand, balance::decimal(19, 3) * unit_cost as held
    from month_end_stock
    join (select variant, arg_min(product, seq) as product from stock_movements group by all)
        using (variant)
    left join product_dimension using (product)
    where year(month_end) = 2025
    union all by name
    select group_name, brand, cost, profit as earned from signed_outflow where year(day) = 2025
)
select
    group_name,
    brand,
    coalesce(sum(held), 0)::double / 12 as mean_stock_cost,
    coalesce(sum(cost), 0)::decimal(18, 2) as cost_of_sales,
    coalesce(sum(earned), 0)::decimal(18, 2) as profit,
    case when mean_stock_cost > 0 then cost_of_sales::double / mean_stock_cost end as turns,
    case when mean_stock_cost > 0 then profit::double / mean_stock_cost end as profit_per_stock
from amounts
group by group_name, brand
