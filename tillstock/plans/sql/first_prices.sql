select
    referencia as product,
    first(preco_cust order by codigo) as unit_cost,
    first(preco_vend order by codigo) as unit_price
from produtos
group by referencia
