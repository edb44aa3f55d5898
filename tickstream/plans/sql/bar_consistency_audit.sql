-- Hour keys where the stored hour bar and the minute rollup differ (null-safe) or one side lacks the key.
WITH rolled AS (
  SELECT symbol, date_trunc('hour', minute AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
         CAST(sum(num_transactions) AS BIGINT) AS n, CAST(sum(total_volume) AS BIGINT) AS v
  FROM minute_bar_store GROUP BY ALL),
stored AS (
  SELECT symbol, hour, CAST(num_transactions AS BIGINT) AS n, CAST(total_volume AS BIGINT) AS v
  FROM hour_bar_store)
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.hour, r.hour) AS hour,
       s.n AS stored_transactions, r.n AS rolled_transactions,
       s.v AS stored_volume, r.v AS rolled_volume
FROM stored s FULL OUTER JOIN rolled r ON s.symbol = r.symbol AND s.hour = r.hour
WHERE s.symbol IS NULL OR r.symbol IS NULL
   OR s.n IS DISTINCT FROM r.n OR s.v IS DISTINCT FROM r.v
