with cents as (
    select seller, day, (sum(discount) * 1000000)::hugeint as top, (sum(gross) * 100)::hugeint
        as bottom
    from classified_orders
    where is_sale and day is not null
    group by all
    having sum(gross) > 0
),
rates as (
    select seller, day, (top // bottom - (top % bottom < 0)::int)::bigint as rate_bp from cents
),
medians as (
    select seller, list_sort(list(rate_bp))[(count(*) + 1) // 2] as median_bp
    from rates
    group by seller
    having count(*) >= 20
),
deviations as (
    select
        seller,
        median_bp,
        list_sort(list(abs(rate_bp - median_bp)))[(count(*) + 1) // 2] as deviation_bp
    from rates
    join medians using (seller)
    group by seller, median_bp
)
select seller, day, rate_bp, median_bp, deviation_bp
from rates
join deviations using (seller)
where rate_bp - median_bp > 5 * greatest(deviation_bp, 100)
