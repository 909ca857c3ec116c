-- uses: retention_ratio
SELECT * FROM retention_ratio WHERE strftime(update_time, '%Y-%m') > strftime(DATE '2018-09-18' - 365, '%Y-%m')
