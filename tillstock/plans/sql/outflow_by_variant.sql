with grouped as (
    select
        variant, day, user_name, kind,
        sum(quantity)::decimal(18, 3) as quantity,
        arg_min(store, seq) as store,
        arg_min(product, seq) as product,
        arg_min(description, seq) as description,
        arg_min(colour, seq) as colour,
        arg_min(size, seq) as size,
        arg_min(time_of_day, seq) as first_time
    from outflow_postings
    where day is not null and user_name is not null
    group by variant, day, user_name, kind
),
priced as (
    select
        g.*,
        d.* exclude (code, product),
        quantity::decimal(19, 3) * coalesce(unit_price, 0) as takings,
        quantity::decimal(19, 3) * coalesce(unit_cost, 0) as outlay
    from grouped g
    left join product_dimension d on d.product = g.product
)
select
    store, day, first_time, user_name, product, variant, description, colour, size, unit,
    group_name, subgroup, brand, quantity, unit_cost, unit_price,
    case when unit_cost > 0 then round_even(unit_price::double / unit_cost::double * 100, 0) / 100
        else 0 end as markup,
    (case when abs(takings) % 0.02 = 0.005 then trunc(takings, 2)
        else round(takings, 2) end)::decimal(18, 2) as revenue,
    (case when abs(outlay) % 0.02 = 0.005 then trunc(outlay, 2)
        else round(outlay, 2) end)::decimal(18, 2) as cost,
    (revenue - cost)::decimal(18, 2) as profit,
    case when cost > 0 then round_even(revenue::double / cost::double * 100, 0) / 100
        else 0 end as margin_ratio,
    kind
from priced
