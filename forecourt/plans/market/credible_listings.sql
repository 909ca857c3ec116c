-- The listings that pass every cleaning rule except recency, which depends on the run date.
SELECT *, floor(quotes / nullif(model_price, 0) * 100e0 + 0.5e0) / 100e0 AS quotes_p
FROM listings
WHERE quotes_p > 0.05e0 AND quotes_p < 0.95e0
  AND user_years > 0 AND user_years < 10
  AND mile > 0 AND mile < 50
  AND year(regdate) - try_cast(model_year AS DOUBLE) >= -2
