select
    date_trunc('month', day)::date as month_start,
    count(*) as row_count,
    min(seq) as first_seq,
    max(seq) as last_seq,
    sum(units_in)::decimal(18, 3) as units_in,
    sum(units_out)::decimal(18, 3) as units_out
from postings
group by all
