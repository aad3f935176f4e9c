SELECT DISTINCT column_name, value FROM {{raw_cells}}
WHERE column_name IN ('region', 'state', 'product', 'unit', 'brand')
