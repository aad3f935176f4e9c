-- The six fuels, five regions and 27 states.
SELECT 'product' AS column_name,
       unnest(['DIESEL', 'DIESEL S10', 'ETANOL', 'GASOLINA', 'GASOLINA ADITIVADA', 'GNV']) AS code
UNION ALL
SELECT 'region', unnest(['CO', 'N', 'NE', 'S', 'SE'])
UNION ALL
SELECT 'state', unnest(string_split(
    'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '))
