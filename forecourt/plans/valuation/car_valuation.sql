-- uses: attach_ledger
SELECT * REPLACE (CASE WHEN is_sold = 0 THEN 10000 * pm_price ELSE deal_price END AS deal_price) FROM attach_ledger
