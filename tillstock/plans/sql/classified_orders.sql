select
    numero_pedido as order_number,
    data_venda as sold_at,
    cast(data_venda as date) as day,
    upper(trim(situacao, ' ')) as status,
    status in ('VENDA SEPD', 'PEDIDO DE VENDA', 'VDA HOMOLOG') as is_sale,
    status = 'TROCA_MERC' as is_return,
    coalesce(nullif(trim(nome_vendedor, ' '), ''), 'Sem Vendedor') as seller,
    coalesce(valor_final, 0) as net,
    coalesce(vl_bruto, 0) as gross,
    coalesce(desconto_total, 0) as discount,
    coalesce(outras_despesas, 0) as surcharge,
    case when status = 'VENDA SEPD' then quant_transp else pseq_item end as items
from pedidos
