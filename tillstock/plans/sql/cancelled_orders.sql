select
    order_number,
    count(*) filter (reason like '%CANC%') as cancel_rows,
    min(day) filter (reason like '%CANC%') as first_cancel_day,
    count(*) filter (reason not like '%CANC%' and regexp_matches(reason, 'RETIRADA|DEVOLUÇÃO'))
        as voided_rows
from postings
group by order_number
having cancel_rows > 0
