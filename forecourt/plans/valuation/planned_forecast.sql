-- uses: yearly_prices
SELECT *, DATE '2018-09-18' AS add_date FROM yearly_prices
