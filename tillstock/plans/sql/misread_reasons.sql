with findings as (
    select 'missed_return' as finding, *
    from postings p
    where reason not like '%DEVOLUÇÃO%' and strip_accents(reason) like '%DEVOLUCAO%'
        and not exists (
            select 1 from postings c
            where c.reason like '%CANC%' and c.order_number is not distinct from p.order_number
        )
    union all
    select 'missed_sale', *
    from postings
    where reason not like '%VENDA PDV%' and regexp_replace(reason, '\PL', '', 'g') like '%VENDAPDV%'
    union all
    select 'false_cancellation', *
    from postings
    where reason like '%CANC%' and not regexp_matches(' ' || reason, '\PLCANC')
)
select
    finding,
    date_trunc('month', day)::date as month_start,
    count(*) as row_count,
    sum(units_in)::decimal(18, 3) as units_in,
    sum(units_out)::decimal(18, 3) as units_out,
    min(seq) as first_seq
from findings
group by all
