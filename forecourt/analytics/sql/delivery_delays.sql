SELECT delivery_no,
       (make_timestamp(epoch_us(received_at))::DATE - collected_on)::INT AS delay_days,
       count(*) AS row_count
FROM {{typed_updates}} GROUP BY ALL
