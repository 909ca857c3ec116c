-- uses: exact_comparables
SELECT model_name, series, auto, count(*) AS cou FROM exact_comparables GROUP BY ALL
