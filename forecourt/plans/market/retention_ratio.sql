SELECT * EXCLUDE (load_time), floor(quotes / nullif(model_price, 0) * 100e0 + 0.5e0) / 100e0 AS quotes_p
FROM listings
