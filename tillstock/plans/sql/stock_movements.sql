select seq, store, product, variant, day, delta from stock_postings
