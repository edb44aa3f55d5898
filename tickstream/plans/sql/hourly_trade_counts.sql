-- Stored hour trade counts for [H-7h, H-1h), as_of 2026-03-12 17:45:30 UTC.
SELECT symbol, hour, CAST(num_transactions AS BIGINT) AS num_transactions
FROM hour_bar_store
WHERE hour >= TIMESTAMPTZ '2026-03-12 10:00:00+00' AND hour < TIMESTAMPTZ '2026-03-12 16:00:00+00'
