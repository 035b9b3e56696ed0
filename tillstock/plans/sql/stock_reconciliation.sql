with ledger as (select product, sum(balance) as units from variants_on_hand group by all),
catalogue as (
    select product, true as listed, sum(quantity::decimal(18, 3)) as implied
    from product_valuation
    group by all
)
select
    product,
    coalesce(units, 0)::decimal(18, 3) as ledger_units,
    implied::decimal(18, 3) as implied_units,
    (ledger_units - implied_units)::decimal(18, 3) as difference,
    case when listed is null then 'not_in_catalogue'
        when implied is null then 'no_quantity'
        when difference between -0.01 and 0.01 then 'agrees'
        else 'differs' end as verdict
from ledger
full join catalogue using (product)
where product is not null
