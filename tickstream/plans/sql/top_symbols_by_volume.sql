-- Top 3 symbols by stored volume over [M-60 min, M), as_of 2026-03-12 17:45:30 UTC.
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank, symbol, total_volume
FROM (
  SELECT symbol, CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume
  FROM minute_bar_store
  WHERE minute >= TIMESTAMPTZ '2026-03-12 16:45:00+00' AND minute < TIMESTAMPTZ '2026-03-12 17:45:00+00'
  GROUP BY symbol)
ORDER BY total_volume DESC, symbol
LIMIT 3
