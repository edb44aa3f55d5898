-- Stored minutes of the 720 complete minutes before 2026-03-12 17:45, one series per symbol.
SELECT symbol,
       list({'minute': minute, 'num_transactions': num_transactions::BIGINT, 'total_volume': total_volume::BIGINT}
            ORDER BY minute) AS series
FROM minute_bar_store
WHERE minute >= TIMESTAMP '2026-03-12 05:45:00' AND minute < TIMESTAMP '2026-03-12 17:45:00'
GROUP BY symbol
