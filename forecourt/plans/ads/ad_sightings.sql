-- uses: clean_listings
-- Each ad's lowest price at each time at which it was seen.
SELECT struct_pack(car_platform, id_che300, regdate, color, location, mile) AS ad, update_time, min(quotes) AS quotes
FROM clean_listings
GROUP BY ALL
