select
    product,
    colour,
    count(*) as sizes,
    count(*) filter (in_stock) as sizes_in_stock,
    string_agg(size, ',' order by size) filter (not in_stock) as missing_sizes,
    sum(units)::decimal(18, 3) as units
from (
    select product, colour, size, bool_or(balance > 0) as in_stock, sum(balance) as units
    from variants_on_hand
    where product is not null and colour is not null and size is not null
    group by all
)
group by product, colour
having bool_or(in_stock) and not bool_and(in_stock)
