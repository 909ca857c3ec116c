-- uses: credible_listings
SELECT * EXCLUDE (load_time)
FROM credible_listings
WHERE strftime(update_time, '%Y-%m') > strftime(DATE '2018-09-18' - 365, '%Y-%m')
