with sizes as (
    select
        brand,
        size,
        coalesce(sum(quantity) filter (kind = 'VENDA'), 0)::decimal(18, 3) as sold,
        coalesce(sum(quantity) filter (kind <> 'VENDA'), 0)::decimal(18, 3) as returned,
        coalesce(sum(revenue) filter (kind <> 'VENDA'), 0)::decimal(18, 2) as returned_revenue
    from outflow_by_variant
    group by all
)
select
    *,
    case when sold > 0 then returned::double / sold::double end as return_rate,
    case when sum(sold) over of_brand > 0
        then (sum(returned) over of_brand)::double / (sum(sold) over of_brand)::double
        end as brand_return_rate
from sizes
window of_brand as (partition by brand)
