select trim(table_name, ' ') as table_name, count(*) as column_count
from schema_columns
where table_name is not null and not coalesce(is_view, false) and coalesce(system_flag, 0) = 0
group by 1
order by 1
