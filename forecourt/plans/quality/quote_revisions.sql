WITH quotes AS (
    SELECT * EXCLUDE (fb_price, pm_price), min(pm_price) AS price
    FROM adhoc_history_primary WHERE pm_price > 0 GROUP BY ALL),
changes AS (
    SELECT add_date, price / lag(price) OVER (
        PARTITION BY select_model_name, select_model_price, select_regdate, select_partition_month
        ORDER BY add_date) - 1 AS change
    FROM quotes)
SELECT add_date, count(*) AS quotes, count(change) AS repeated_quotes, avg(change) AS mean_change,
       avg(abs(change)) AS mean_abs_change, count(*) FILTER (abs(change) > 0.05e0) AS large_changes
FROM changes GROUP BY ALL
