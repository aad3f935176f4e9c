SELECT * EXCLUDE (file_name, date_text, sale_text, purchase_text) FROM {{typed_rows}}
