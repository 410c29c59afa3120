-- The one quote that counts for each token and time.
SELECT DISTINCT ON (lower(token), quoted_at) lower(token) AS quoted_token, quoted_at, price_eth, decimals
FROM token_prices
WHERE token IS NOT NULL AND isfinite(price_eth) AND price_eth >= 0 AND decimals BETWEEN 0 AND 255
ORDER BY price_eth DESC, decimals DESC
