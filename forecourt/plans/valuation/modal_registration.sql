-- uses: registration_frequency
SELECT select_model_id, max(select_regdate) AS modal_date
FROM (FROM registration_frequency QUALIFY rank() OVER (PARTITION BY select_model_id ORDER BY votes DESC) = 1)
WHERE select_model_id IS NOT NULL
GROUP BY ALL
