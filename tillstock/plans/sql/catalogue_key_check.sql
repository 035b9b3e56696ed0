with defined as (
    select 'reference' as subject, referencia as key_value from produtos
    union all select 'group', codigo::text from grupos
    union all select 'brand', codigo::text from marcas
    union all select 'subgroup', codigo::text from produtos_sub_grupo
),
used as (
    select 'group' as subject, grupo::text as key_value from produtos
    union all select 'brand', marca::text from produtos
    union all select 'subgroup', sub_grupo::text from produtos
)
select 'repeated_' || subject as problem, key_value, count(*) as row_count
from defined
where key_value is not null
group by all
having count(*) > 1
union all
select 'unknown_' || subject, key_value, count(*)
from used
anti join defined using (subject, key_value)
where key_value is not null
group by all
