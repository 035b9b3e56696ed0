with receipts as (
    select
        variant,
        date '2025-12-31' - day as age,
        sum(delta) over (partition by variant) as balance,
        greatest(delta, 0) as received,
        sum(greatest(delta, 0)) over (partition by variant order by day desc nulls last, seq)
            as so_far
    from stock_movements
),
assigned as (
    select *, greatest(least(received, balance - (so_far - received)), 0) as units from receipts
)
select
    variant,
    balance::decimal(18, 3) as balance,
    coalesce(sum(units) filter (age <= 30), 0)::decimal(18, 3) as units_30,
    coalesce(sum(units) filter (age between 31 and 90), 0)::decimal(18, 3) as units_90,
    coalesce(sum(units) filter (age between 91 and 180), 0)::decimal(18, 3) as units_180,
    coalesce(sum(units) filter (age > 180 or age is null), 0)::decimal(18, 3) as units_older
from assigned
where balance > 0
group by all
