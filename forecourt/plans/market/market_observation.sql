-- uses: series_counts, comparables, province_supply
SELECT series, count_s,
       (SELECT count(*) FROM comparables c WHERE c.series IS NOT DISTINCT FROM s.series) AS comparable_rows,
       (SELECT coalesce(sum(count_n), 0)::BIGINT FROM province_supply p WHERE p.series = s.series) AS supply_total
FROM series_counts s
