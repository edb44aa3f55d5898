-- Stored minute volume per symbol over [2026-03-10, 2026-03-11) UTC.
SELECT symbol, CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume
FROM minute_bar_store
WHERE minute >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND minute < TIMESTAMPTZ '2026-03-11 00:00:00+00'
GROUP BY symbol
