select
    c.day::date as day,
    coalesce(d.net, 0) as actual,
    (select coalesce(sum(net), 0)::double / 364
        from daily_detail
        where date '2025-10-01' - day between 1 and 364) as baseline
from generate_series(date '2025-10-01', date '2025-12-31', interval 1 day) c(day)
left join daily_detail d on d.day = c.day
