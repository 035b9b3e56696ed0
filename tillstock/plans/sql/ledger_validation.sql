select seq, 'no_day' as problem from postings where day is null
union all
select seq, 'no_user' from postings where user_name is null
union all
select seq, 'no_product' from postings where product is null
union all
select seq, 'unknown_product'
from postings
where product is not null and not exists (select 1 from produtos where referencia = product)
union all
select seq, 'negative_quantity' from postings where units_in < 0 or units_out < 0
union all
select seq, 'bad_time'
from postings
where not regexp_full_match(time_of_day, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
