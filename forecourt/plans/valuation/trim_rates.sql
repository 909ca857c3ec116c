-- Each priced catalog trim with the rates of its series.
SELECT id_che300, r.* FROM trim_catalog JOIN price_rates r USING (series) WHERE model_price IS NOT NULL
