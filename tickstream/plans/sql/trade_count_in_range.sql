-- Stored trade count over [2026-03-10, 2026-03-11) UTC, every symbol.
SELECT CAST(coalesce(sum(num_transactions), 0) AS BIGINT) AS num_trades
FROM minute_bar_store
WHERE minute >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND minute < TIMESTAMPTZ '2026-03-11 00:00:00+00'
