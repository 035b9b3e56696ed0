select seq, kind, store, product, variant, day, user_name, order_number, quantity
from outflow_postings
