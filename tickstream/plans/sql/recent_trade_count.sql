-- ETHUSD trades over [M-721 min, M-1 min), as_of 2026-03-12 17:45:30 UTC; 0 when none.
SELECT 'ETHUSD' AS symbol, CAST(coalesce(sum(num_transactions), 0) AS BIGINT) AS num_trades
FROM minute_bar_store
WHERE symbol = 'ETHUSD'
  AND minute >= TIMESTAMPTZ '2026-03-12 05:44:00+00' AND minute < TIMESTAMPTZ '2026-03-12 17:44:00+00'
