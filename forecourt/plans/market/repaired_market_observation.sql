-- uses: listing_repair, watchlist, market_observation
WITH watched AS (SELECT * FROM listing_repair WHERE id_che300 IN (FROM watchlist)),
thin AS (SELECT model_name, series, auto FROM watched GROUP BY ALL HAVING count(*) < 800),
chosen AS (
    SELECT series FROM watched
    UNION ALL
    SELECT r.series FROM thin g
    JOIN listing_repair r ON r.series = g.series AND r.auto = g.auto AND r.model_year = g.model_name[1:4]),
supply AS (
    SELECT brand, series, province, count(*) AS count_n FROM listing_repair
    WHERE series IN (SELECT series FROM watched) GROUP BY ALL),
figures AS (
    SELECT series, coalesce(sum(COLUMNS(* EXCLUDE (series))), 0)::BIGINT
    FROM (SELECT series, 1 AS count_s, recovered::INT AS recovered_rows, (matched_by = 'name')::INT AS linked_rows
          FROM listing_repair
          UNION ALL BY NAME SELECT series, 1 AS comparable_rows FROM chosen
          UNION ALL BY NAME SELECT series, count_n AS supply_total, 1 AS supply_rows FROM supply
          UNION ALL BY NAME
          SELECT series, count_s AS old_count, comparable_rows AS old_comparables, supply_total AS old_supply
          FROM market_observation)
    GROUP BY series)
SELECT series, count_s, comparable_rows, supply_total, supply_rows, count_s - old_count AS count_gain,
       comparable_rows - old_comparables AS comparable_gain, supply_total - old_supply AS supply_gain,
       recovered_rows, linked_rows
FROM figures
