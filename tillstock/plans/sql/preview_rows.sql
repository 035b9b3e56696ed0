select *
from kardex
order by seq
limit (select case when count(*) > 50 then 5 else 10 end from kardex)
