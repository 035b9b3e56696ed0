select term, table_name, column_count
from (select unnest(['PRODUTO', 'KARDEX', '_LOG', 'INEXISTENTE']) as term, * from table_inventory)
where contains(table_name, term)
