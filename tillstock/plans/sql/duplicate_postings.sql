select
    seq,
    first_value(seq) over copies as original_seq,
    row_number() over copies as copy_number,
    codigo_produto as product,
    data_movimento as day
from kardex
window copies as (
    partition by loja, codigo_produto, cod_grade, descricao, historico, tipo, qtde_entrada,
        qtde_saida, cod_grade_cor, cod_grade_tamanho, nome_usuario, data_movimento,
        hora_movimento, numero_pedido
    order by seq
)
qualify copy_number > 1
