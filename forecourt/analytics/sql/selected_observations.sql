SELECT station_id, product, collected_on, brand, sale_price
FROM {{typed_rows}}
WHERE product IN ('DIESEL', 'DIESEL S10', 'GASOLINA', 'GASOLINA ADITIVADA')
  AND brand IN ('BRANCA', 'IPIRANGA', 'RAIZEN', 'VIBRA ENERGIA', 'PETROBRAS DISTRIBUIDORA S.A.')
