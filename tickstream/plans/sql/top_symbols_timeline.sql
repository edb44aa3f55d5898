-- Top 3 symbols by stored volume over [M-60 min, M), for every minute M that has bars in this range.
SELECT "at", CAST(rank AS INTEGER) AS rank, symbol, total_volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY "at" ORDER BY total_volume DESC, symbol) AS rank
  FROM (
    SELECT minute + to_minutes(after) AS "at", symbol, CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume
    FROM minute_bar_store, range(1, 61) AS minutes(after)
    GROUP BY ALL))
WHERE rank <= 3
