select codigo_kit as kit, codigo_componente as component, sum(quantidade)::double as quantity
from produtos_composicao
where codigo_kit is not null and codigo_componente is not null and quantidade > 0
group by all
