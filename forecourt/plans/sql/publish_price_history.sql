SELECT region, state, city, station_name, station_id, street, street_number, address_extra,
       district, postal_code, brand, product, unit, collected_on, purchase_price, sale_price,
       prev_sale_price, prev_collected_on, days_since_prev
FROM {{price_history}}
