with recursive uses as (
    select distinct product, variant from postings where product is not null and not lacks_variant
),
linked as (
    select distinct a.product, b.product as other
    from uses a
    join uses b on a.variant = b.variant and a.product <> b.product
),
reached(product, other) as (
    select product, other from linked
    union
    select r.product, l.other from reached r join linked l on l.product = r.other
)
select product, min(other) as family, count(*) as family_size
from reached
group by product
