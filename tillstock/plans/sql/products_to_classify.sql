select code, known_group
from (
    select
        codigo as code,
        data_cadastro,
        case when grupo in (select codigo from grupos) then grupo end as known_group
    from produtos
)
where known_group is null or data_cadastro is null or data_cadastro >= date '2025-07-01'
