-- uses: planned_forecast, clean_listings
SELECT select_model_id, select_partition_month, t.series, fb_price, count(quotes) AS market_rows,
       avg(quotes) AS mean_quotes, avg(quotes_p) AS mean_retention, t.model_price * mean_retention AS market_price,
       fb_price / nullif(market_price, 0) AS forecast_ratio
FROM planned_forecast
JOIN (VALUES ('2019', 0.83e0, 1.17e0), ('2020', 1.84e0, 2.18e0)) ages(select_partition_month, youngest, oldest)
USING (select_partition_month)
LEFT JOIN trim_catalog t ON t.id_che300 = select_model_id
LEFT JOIN clean_listings c ON c.series = t.series AND user_years BETWEEN youngest AND oldest
GROUP BY select_model_id, select_partition_month, t.series, fb_price, t.model_price
