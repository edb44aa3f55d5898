-- Report ranges for each distinct publication instant (UTC floors).
WITH t AS (SELECT DISTINCT published_at AS as_of FROM trade_records),
f AS (SELECT as_of,
             date_trunc('hour', as_of AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS h,
             date_trunc('minute', as_of AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS m
      FROM t)
SELECT as_of,
       h - INTERVAL 7 HOUR AS q1_start, h - INTERVAL 1 HOUR AS q1_end,
       h - INTERVAL 12 HOUR AS q3_start, h AS q3_end,
       m - INTERVAL 721 MINUTE AS q4_start, m - INTERVAL 1 MINUTE AS q4_end,
       m - INTERVAL 60 MINUTE AS q5_start, m AS q5_end
FROM f
