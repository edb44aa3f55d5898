-- Buy and sell price side by side for every symbol with a key ending exactly in _Buy or _Sell.
WITH sides AS (
  SELECT CASE WHEN suffix(cache_key, '_Buy') THEN left(cache_key, length(cache_key) - 4)
              ELSE left(cache_key, length(cache_key) - 5) END AS symbol,
         CASE WHEN suffix(cache_key, '_Buy') THEN 'Buy' ELSE 'Sell' END AS side,
         TRY_CAST(trim(price_text) AS DOUBLE) AS price
  FROM price_cache
  WHERE suffix(cache_key, '_Buy') OR suffix(cache_key, '_Sell'))
SELECT symbol, max(price) FILTER (WHERE side = 'Buy') AS buy_price,
       max(price) FILTER (WHERE side = 'Sell') AS sell_price
FROM sides GROUP BY symbol
