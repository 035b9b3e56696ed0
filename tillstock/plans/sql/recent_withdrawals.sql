select
    order_number,
    min(day) as first_day,
    count(*) as line_count,
    exists (select 1 from cancelled_orders c where c.order_number = p.order_number) as cancelled
from postings p
where reason like '%RETIRADA%' and reason not like '%CANC%'
    and order_number is not null and day is not null
group by order_number
having first_day >= date '2025-07-01'
