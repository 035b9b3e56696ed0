with moved as (
    select
        store,
        date_trunc('month', day)::date as month,
        case when reason like '%CANC%' then 'cancellations'
            when reason like '%DEVOLU%' then 'returns'
            when regexp_matches(reason, 'VENDA PDV|RETIRADA') then 'sales'
            when reason like '%TRANSFER%' then 'transfers'
            when regexp_matches(reason, 'ENTRADA|INCLUS') then 'receipts'
            else 'other' end as kind,
        sum(delta) as units,
        sum(delta::decimal(19, 3) * unit_cost) as cost_value
    from stock_postings
    left join first_prices using (product)
    group by all
),
lines as (
    select distinct
        store,
        month as month_start,
        unnest([
            'opening', 'cancellations', 'returns', 'sales', 'transfers', 'receipts', 'other',
            'closing'
        ]) as line
    from moved
    where month is not null
)
select
    l.store,
    month_start,
    line,
    coalesce(sum(units), 0)::decimal(18, 3) as units,
    coalesce(sum(cost_value), 0)::decimal(37, 7) as cost_value
from lines l
left join moved m on m.store is not distinct from l.store and case line
    when 'opening' then month is null or month < month_start
    when 'closing' then month is null or month <= month_start
    else month = month_start and kind = line end
group by all
