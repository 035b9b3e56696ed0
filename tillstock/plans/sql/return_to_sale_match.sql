with sales as (select * from outflow_movements where kind = 'VENDA' and quantity > 0),
returned as (select * from outflow_movements where kind = 'DEVOLUCAO'),
best as (
    select r.seq, s.seq as sale_seq, s.day as sale_day
    from returned r
    join sales s on s.store = r.store and s.variant = r.variant
    where r.day - s.day between 1 and 30 or (r.day = s.day and s.seq < r.seq)
    qualify row_number() over (partition by r.seq order by s.day desc, s.seq desc) = 1
)
select
    seq as return_seq, store, variant, day as return_day, sale_seq, sale_day,
    (day - sale_day)::int as days_between
from returned
left join best using (seq)
