-- uses: retention_ratio
SELECT * FROM retention_ratio WHERE year(regdate) - try_cast(model_year AS DOUBLE) >= -2
