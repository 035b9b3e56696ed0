select
    seq,
    loja as store,
    codigo_produto as product,
    not regexp_matches(coalesce(cod_grade, ''), '[^\t-\r\x{85}\p{Z}]') as lacks_variant,
    case when lacks_variant then concat(codigo_produto, '_UNICO') else cod_grade end as variant,
    descricao as description,
    upper(coalesce(historico, '')) as reason,
    coalesce(qtde_entrada, 0) as units_in,
    coalesce(qtde_saida, 0) as units_out,
    cod_grade_cor as colour,
    cod_grade_tamanho as size,
    nome_usuario as user_name,
    data_movimento as day,
    hora_movimento as time_of_day,
    numero_pedido as order_number
from kardex
