with sections as (
    select 'daily_detail' as section, strftime(day, '%Y-%m-%d') as row_key, * exclude (day, weekday)
    from daily_detail
    union all by name
    select 'weekday_summary' as section, weekday as row_key, * exclude (position, weekday)
    from weekday_summary
    union all by name
    select 'period_totals' as section, line as row_key, * exclude (position, line)
    from period_totals
    union all by name
    select 'payment_split' as section, line as row_key, * exclude (position, line)
    from payment_split
    union all by name
    select 'order_counters' as section, metric as row_key, total
    from order_counters
    union all by name
    select 'seller_ranking' as section, seller as row_key, net_sales
    from seller_ranking
)
select *
from (select section, row_key, columns(* exclude (section, row_key))::double from sections)
unpivot (value for measure in (columns(* exclude (section, row_key))))
