-- Stored hour counts and volumes for [H-12h, H), as_of 2026-03-12 17:45:30 UTC.
SELECT symbol, hour, CAST(num_transactions AS BIGINT) AS num_transactions,
       CAST(total_volume AS BIGINT) AS total_volume
FROM hour_bar_store
WHERE hour >= TIMESTAMPTZ '2026-03-12 05:00:00+00' AND hour < TIMESTAMPTZ '2026-03-12 17:00:00+00'
