-- Cached ETHUSD buy and sell prices; text read as a number, null when absent or not a number.
SELECT 'ETHUSD' AS symbol,
       max(TRY_CAST(trim(price_text) AS DOUBLE)) FILTER (WHERE cache_key = 'ETHUSD_Buy') AS buy_price,
       max(TRY_CAST(trim(price_text) AS DOUBLE)) FILTER (WHERE cache_key = 'ETHUSD_Sell') AS sell_price
FROM price_cache
