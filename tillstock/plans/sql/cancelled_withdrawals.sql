select
    seq,
    numero_pedido as order_number,
    codigo_produto as product,
    data_movimento as day,
    qtde_saida as quantity
from kardex k
join cancelled_orders c on c.order_number is not distinct from k.numero_pedido
where upper(historico) like '%RETIRADA%' and upper(historico) not like '%CANC%'
