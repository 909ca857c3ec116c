-- uses: yearly_prices
SELECT *, DATE '2018-09-04' AS add_date FROM yearly_prices
UNION ALL
SELECT *, DATE '2018-09-18' FROM yearly_prices WHERE select_partition_month = '2020'
