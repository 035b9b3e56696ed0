with members as (
    select order_number, product, count(*) over (partition by product) as support
    from (
        select distinct order_number, product
        from outflow_movements
        where kind = 'VENDA' and quantity > 0 and order_number is not null and product is not null
    )
)
select
    a.product as product_a,
    b.product as product_b,
    count(*) as baskets,
    a.support as baskets_a,
    b.support as baskets_b,
    count(*) / a.support as confidence,
    count(*) * (select count(distinct order_number) from members) / (a.support * b.support) as lift
from members a
join members b on a.order_number = b.order_number and a.product < b.product
group by a.product, b.product, a.support, b.support
having count(*) >= 3
