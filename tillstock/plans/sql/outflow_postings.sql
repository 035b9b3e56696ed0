with marked as (
    select *, bool_or(reason like '%CANC%') over (partition by order_number) as cancelled
    from postings
)
select *, 'VENDA' as kind, units_out as quantity
from marked
where reason like '%VENDA PDV%' or reason like '%RETIRADA%' and not cancelled
union all
select *, 'DEVOLUCAO', units_in
from marked
where reason like '%DEVOLUÇÃO%' and not cancelled
