select *, case when cost > 0 then revenue::double / cost::double else 0 end as margin_ratio
from (
    select
        (3 - bit_count(grouping(group_name, subgroup, brand)))::int as depth,
        group_name,
        subgroup,
        brand,
        coalesce(sum(units), 0)::decimal(18, 3) as units,
        coalesce(sum(revenue), 0)::decimal(18, 2) as revenue,
        coalesce(sum(cost), 0)::decimal(18, 2) as cost,
        coalesce(sum(profit), 0)::decimal(18, 2) as profit
    from signed_outflow
    group by rollup (group_name, subgroup, brand)
)
