select * replace (ltrim(size, '''') as size) from outflow_by_variant
