-- uses: clean_listings, trim_support
SELECT series, * EXCLUDE (series) FROM clean_listings WHERE series IN (SELECT series FROM trim_support)
