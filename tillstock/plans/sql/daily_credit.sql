select cast(data_hora as date) as day, coalesce(sum(valor_aprazo), 0)::decimal(18, 2) as credit
from movcaixa
where upper(trim(documento, ' ')) = 'VENDA'
group by all
