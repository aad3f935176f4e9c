SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, state,
       count(*) AS row_count, count(*) FILTER (delay > 21) AS late_rows,
       count(*) - count(collected_on) AS undated_rows, max(delay)::INT AS max_delay_days
FROM (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE - collected_on AS delay
    FROM {{typed_updates}}
)
GROUP BY ALL
