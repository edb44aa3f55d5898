-- Stored counts and volumes by symbol and UTC day, by symbol, by day and over all.
SELECT CASE grouping(symbol, day) WHEN 0 THEN 'symbol_day' WHEN 1 THEN 'symbol' WHEN 2 THEN 'day' ELSE 'all' END AS level,
       symbol, day,
       CAST(coalesce(sum(num_transactions), 0) AS BIGINT) AS num_transactions,
       CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume
FROM (SELECT *, CAST(hour AS DATE) AS day FROM hour_bar_store)
GROUP BY GROUPING SETS ((symbol, day), (symbol), (day), ())
HAVING count(*) > 0
