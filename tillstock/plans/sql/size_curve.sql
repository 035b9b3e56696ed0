with sizes as (
    select group_name, size, sum(sold)::decimal(18, 3) as sold, sum(held)::decimal(18, 3) as on_hand
    from (
        select group_name, size, case when kind = 'VENDA' then quantity else 0 end as sold, 0
            as held
        from outflow_by_variant
        union all
        select group_name, size, 0, balance from stock_by_variant
    )
    where size is not null
    group by all
)
select
    *,
    coalesce(sold::double / nullif(sum(sold) over in_group, 0)::double, 0) as sold_share,
    coalesce(on_hand::double / nullif(sum(on_hand) over in_group, 0)::double, 0) as stock_share
from sizes
window in_group as (partition by group_name)
