select
    codigo as code,
    referencia as product,
    nome as name,
    unidade as unit,
    round_even(implied * 1000, 0) / 1000 + 0.0 as quantity,
    preco_cust as unit_cost,
    preco_vend as unit_price,
    vr_estoque_total as cost_value,
    round_even(preco_vend::double * implied * 100, 0) / 100 + 0.0 as retail_value,
    data_cadastro as registered_on,
    case when ' ' || tidy like '% ESTOQUE' then 'ESTOQUE'
        when regexp_full_match(right(tidy, 4), '[0-9X]{4}') then 'COMPRA' end as status,
    case when status = 'COMPRA' then 'PEDIDO ' || right(tidy, 4) end as level
from (
    select
        *,
        vr_estoque_total::double / nullif(preco_cust, 0)::double as implied,
        upper(trim(nome, ' ')) as tidy
    from produtos
)
