select day, credit
from daily_credit c
where credit <> 0
    and not exists (select 1 from classified_orders o where o.day is not distinct from c.day)
