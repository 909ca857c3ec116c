-- uses: retention_ratio
SELECT * FROM retention_ratio WHERE mile > 0 AND mile < 50
