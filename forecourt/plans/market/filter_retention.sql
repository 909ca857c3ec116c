-- uses: retention_ratio
SELECT * FROM retention_ratio WHERE quotes_p > 0.05e0 AND quotes_p < 0.95e0
