select
    variant,
    greatest(sum(delta), 0)::decimal(18, 3) as balance,
    arg_min(store, seq) as store,
    arg_min(product, seq) as product,
    arg_min(description, seq) as description,
    arg_min(colour, seq) as colour,
    arg_min(size, seq) as size,
    arg_max(user_name, seq) as last_user,
    max(day) as last_day,
    arg_max(time_of_day, seq) as last_time
from stock_postings
group by variant
having sum(delta) > 0 or not contains(variant, '_UNICO')
