-- uses: retention_ratio
SELECT * FROM retention_ratio WHERE user_years > 0 AND user_years < 10
