-- uses: clean_listings, watchlist
SELECT id_che300, c.* EXCLUDE (id_che300) FROM clean_listings c JOIN watchlist USING (id_che300)
