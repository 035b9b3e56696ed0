with standing as (
    select * from kardex anti join duplicate_postings using (seq)
),
meant as (
    select ltrim(trim(upper(referencia), ' '), '0') as plain, min(referencia) as reference
    from produtos
    group by plain
    having count(distinct referencia) = 1 and plain <> ''
)
select seq, 'double_posting' as repair, null::varchar as old_value, null::varchar as new_value
from duplicate_postings
union all
select seq, 'product_code', codigo_produto, reference
from standing
join meant on plain = ltrim(trim(upper(codigo_produto), ' '), '0')
anti join produtos on codigo_produto = referencia
union all
select seq, 'missing_day', null, gravado_em::date::varchar
from standing
where data_movimento is null
