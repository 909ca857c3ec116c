-- uses: retention_ratio
WITH screened AS (
    SELECT car_platform,
           [(quotes_p > 0.05e0 AND quotes_p < 0.95e0) IS NOT TRUE,
            (user_years > 0 AND user_years < 10) IS NOT TRUE,
            (mile > 0 AND mile < 50) IS NOT TRUE,
            (update_time >= DATE '2017-10-01') IS NOT TRUE,
            (year(regdate) - try_cast(model_year AS DOUBLE) >= -2) IS NOT TRUE] AS fails,
           unnest(['retention', 'age', 'mileage', 'recency', 'registration']) AS rule_name,
           unnest([1, 2, 3, 4, 5]) AS rule_number
    FROM retention_ratio)
SELECT car_platform, rule_name, count(*) AS received, count(*) FILTER (fails[rule_number]) AS failed,
       count(*) FILTER (list_position(fails, true) = rule_number) AS failed_first
FROM screened
GROUP BY car_platform, rule_name
