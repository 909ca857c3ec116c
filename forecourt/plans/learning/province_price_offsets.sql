-- uses: clean_listings, fit_price_model
SELECT province, count(*) AS listings,
       round(avg(quotes_p - (intercept + age_slope * user_years + mile_slope * mile)), 6) AS ratio_offset
FROM clean_listings JOIN fit_price_model USING (series)
WHERE province IS NOT NULL
GROUP BY province
