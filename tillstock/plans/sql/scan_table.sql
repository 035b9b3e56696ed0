select
    seq, loja, codigo_produto, cod_grade, historico, qtde_entrada, qtde_saida, nome_usuario,
    data_movimento, numero_pedido
from kardex
where data_movimento >= date '2025-03-10'
