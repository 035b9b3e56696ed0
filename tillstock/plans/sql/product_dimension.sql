select
    p.codigo as code,
    p.referencia as product,
    p.unidade as unit,
    p.preco_cust as unit_cost,
    p.preco_vend as unit_price,
    g.nome_grupo as group_name,
    s.descricao as subgroup,
    m.nome_marca as brand
from produtos p
left join grupos g on g.codigo = p.grupo
left join produtos_sub_grupo s on s.codigo = p.sub_grupo
left join marcas m on m.codigo = p.marca
