with counts as (
    select store, variant, day, seq, qtde_entrada as counted
    from postings
    join kardex using (seq)
    where reason like '%BALAN%' and store is not null and day is not null and counted is not null
    qualify seq = max(seq) over (partition by store, variant, day)
),
booked as (
    select c.*, coalesce(sum(delta), 0)::decimal(18, 3) as book
    from counts c
    left join stock_movements m on m.store = c.store and m.variant = c.variant
        and (m.day is null or m.day < c.day or m.day = c.day and m.seq < c.seq)
    group by all
)
select
    *,
    (counted - book)::decimal(18, 3) as variance,
    (counted - book - lag(counted - book, 1, 0) over (partition by store, variant order by day))
        ::decimal(18, 3) as new_variance
from booked
