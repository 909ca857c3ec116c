-- uses: ad_sightings
SELECT ad.*, update_time AS valid_from, lead(update_time) OVER (PARTITION BY ad ORDER BY update_time) AS valid_to,
       quotes, previous_quotes
FROM (SELECT *, lag(quotes) OVER (PARTITION BY ad ORDER BY update_time) AS previous_quotes FROM ad_sightings)
WHERE quotes IS DISTINCT FROM previous_quotes
