-- uses: sold_cohort, stock_cohort, forward_cohort
FROM sold_cohort UNION ALL FROM stock_cohort UNION ALL FROM forward_cohort
