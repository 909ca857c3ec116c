WITH sizes AS (
    SELECT add_date, count(*) AS row_count, count(DISTINCT h) AS distinct_rows
    FROM adhoc_history_primary h GROUP BY ALL),
compared AS (
    SELECT *, median(distinct_rows) OVER (ORDER BY add_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS usual_rows,
           coalesce((add_date - lag(add_date) OVER (ORDER BY add_date) - 1) // 7, 0) AS runs_missed
    FROM sizes)
SELECT *, CASE WHEN 5 * distinct_rows < 4 * row_count THEN 'repeated'
               WHEN 5 * distinct_rows < 4 * usual_rows THEN 'short' END AS finding
FROM compared
