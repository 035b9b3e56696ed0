select
    count(*) as row_count,
    count(distinct variant) as variants,
    count(distinct day) as days,
    count(distinct user_name) as users,
    coalesce(sum(quantity), 0)::decimal(18, 3) as units,
    count(*) filter (kind = 'VENDA') as sale_rows,
    count(*) filter (kind = 'DEVOLUCAO') as return_rows,
    coalesce(sum(revenue), 0)::decimal(18, 2) as revenue,
    coalesce(sum(cost), 0)::decimal(18, 2) as cost,
    coalesce(sum(profit), 0)::decimal(18, 2) as profit,
    avg(markup) as mean_markup,
    avg(margin_ratio) as mean_margin_ratio
from outflow_by_variant
