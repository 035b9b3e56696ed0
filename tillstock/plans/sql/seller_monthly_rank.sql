with months as (
    select
        date_trunc('month', day)::date as month_start,
        seller,
        sum(case when is_sale then net else -net end)::decimal(18, 2) as net_sales
    from classified_orders
    where day is not null and (is_sale or is_return)
    group by all
    having bool_or(is_sale)
),
placed as (
    select *, rank() over (partition by month_start order by net_sales desc) as place from months
)
select p.*, earlier.place as previous_place
from placed p
left join placed earlier
    on earlier.seller = p.seller and earlier.month_start = p.month_start - interval 1 month
