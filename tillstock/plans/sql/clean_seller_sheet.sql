-- Exact for amounts typed with up to 18 decimal places.
with typed as (
    select linha, vendedor, trim(data_texto, ' ') as day_text, trim(valor_texto, ' ') as amount_text
    from planilha_vendedor
),
parsed as (
    select
        *,
        case when regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            then try_cast(amount_text as decimal(36, 18)) end as amount
    from typed
)
select
    linha as line_number,
    case when regexp_full_match(day_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        then try_cast(day_text[:10] as date) end as day,
    nullif(vendedor, '') as seller,
    coalesce(try_cast(
        case when abs(amount) % 0.02 = 0.005 then trunc(amount, 2) else round(amount, 2) end
        as decimal(18, 2)), 0) as net_sales
from parsed
