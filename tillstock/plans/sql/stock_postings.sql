select *, (units_in - units_out)::decimal(18, 3) as delta
from postings
where reason not like '%BALAN%' and (units_in > 0 or units_out > 0)
qualify not (
    product is not null
    and regexp_matches(reason, 'INCLUS[AÃ]O DE PRODUTO')
    and bool_or(regexp_matches(reason, 'INCLUS[AÃ]O DE GRADE')) over (partition by product)
)
