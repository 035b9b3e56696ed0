select
    store,
    count(*) as row_count,
    count(*) - count(delay) as undated,
    count(*) filter (delay < 0) as ahead,
    count(*) filter (delay = 0) as same_day,
    count(*) filter (delay = 1) as next_day,
    count(*) filter (delay between 2 and 7) as within_week,
    count(*) filter (delay >= 8) as later,
    max(delay)::int as max_delay_days
from (select loja as store, gravado_em::date - data_movimento as delay from kardex)
group by store
