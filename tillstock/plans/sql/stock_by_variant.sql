select
    store, v.product, variant, description, unit, group_name, subgroup, brand,
    unit_cost, unit_price, balance,
    (balance::decimal(19, 3) * coalesce(unit_cost, 0))::decimal(37, 7) as cost_value,
    (balance::decimal(19, 3) * coalesce(unit_price, 0))::decimal(37, 7) as retail_value,
    colour, size, last_user, last_day, last_time
from variants_on_hand v
left join product_dimension d on d.product = v.product
