-- Stored minute bars rolled up to UTC hours; sums skip nulls.
SELECT symbol, date_trunc('hour', minute AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       CAST(sum(num_transactions) AS BIGINT) AS num_transactions,
       CAST(sum(total_volume) AS BIGINT) AS total_volume
FROM minute_bar_store
GROUP BY ALL
