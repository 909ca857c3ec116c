-- uses: fill_valuation_date
SELECT * FROM fill_valuation_date WHERE cohort = 'sold'
UNION ALL
SELECT * REPLACE (DATE '2018-09-18' + unnest([0, 31, 62, 93, 124]) AS select_partition_month)
FROM fill_valuation_date WHERE cohort <> 'sold'
