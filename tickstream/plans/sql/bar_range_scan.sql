-- Stored ETHUSD minute bars over [2026-03-05 22:00, 2026-03-06 02:00) UTC.
SELECT symbol, minute, CAST(num_transactions AS BIGINT) AS num_transactions,
       CAST(total_volume AS BIGINT) AS total_volume
FROM minute_bar_store
WHERE symbol = 'ETHUSD'
  AND minute >= TIMESTAMPTZ '2026-03-05 22:00:00+00' AND minute < TIMESTAMPTZ '2026-03-06 02:00:00+00'
