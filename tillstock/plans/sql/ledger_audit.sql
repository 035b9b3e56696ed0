with uncounted as (select * from postings where reason not like '%BALAN%'),
moving as (select * from uncounted where units_in > 0 or units_out > 0),
emptied as (
    select variant
    from stock_movements
    where contains(variant, '_UNICO')
    group by variant
    having sum(delta) <= 0
)
select *
from (
    values
    (0, 'stock', 'stock_counts',
        (select count(*) from postings) - (select count(*) from uncounted)),
    (1, 'stock', 'empty_movements',
        (select count(*) from uncounted) - (select count(*) from moving)),
    (2, 'stock', 'filled_keys', (select count(*) from moving where lacks_variant)),
    (3, 'stock', 'superseded_openings',
        (select count(*) from moving) - (select count(*) from stock_movements)),
    (4, 'stock', 'empty_placeholders', (select count(*) from emptied)),
    (5, 'outflow', 'cancelled_orders', (select count(*) from cancelled_orders)),
    (6, 'outflow', 'sale_movements', (select count(*) from outflow_movements where kind = 'VENDA')),
    (7, 'outflow', 'return_movements',
        (select count(*) from outflow_movements where kind <> 'VENDA'))
) rules(position, job, rule, affected)
