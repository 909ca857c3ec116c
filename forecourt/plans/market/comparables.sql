-- uses: exact_comparables, fallback_comparables
SELECT * FROM exact_comparables UNION ALL SELECT * FROM fallback_comparables
