with kardex as (select * from kardex where coalesce(data_movimento <= date '2025-12-31', true)),
changes as (
    select variant, store, delta, 0 as sold from {stock_movements}
    union all
    select variant, store, 0, case when kind = 'VENDA' then quantity else -quantity end
    from {outflow_movements}
    where date '2025-12-31' - day between 0 and 27
),
stores as (
    select variant, store, floor(greatest(sum(delta), 0) - greatest(sum(sold), 0))::bigint as spare
    from changes
    where store is not null
    group by all
),
spans as (
    select
        *,
        sum(abs(spare)) over (partition by variant, sign(spare) order by abs(spare) desc, store)
            as ends,
        ends - abs(spare) as begins
    from stores
)
select
    g.variant,
    g.store as from_store,
    t.store as to_store,
    (least(g.ends, t.ends) - greatest(g.begins, t.begins))::bigint as units
from spans g
join spans t on t.variant = g.variant and g.spare > 0 and t.spare < 0
where units > 0
