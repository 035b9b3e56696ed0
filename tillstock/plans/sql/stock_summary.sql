select
    count(*) as variants,
    count(*) filter (not contains(variant, '_UNICO')) as real_variants,
    count(*) filter (contains(variant, '_UNICO')) as placeholder_variants,
    count(*) filter (balance > 0) as in_stock,
    count(*) filter (balance = 0) as zero_stock,
    coalesce(sum(balance), 0)::decimal(18, 3) as units
from stock_by_variant
