-- uses: registration_frequency, modal_registration
SELECT select_model_id, sum(f.votes)::BIGINT AS requests,
       coalesce(max(f.votes) FILTER (select_regdate = DATE '1899-12-31'), 0) AS placeholders,
       modal_date, max(f.votes) AS votes,
       list(f.votes ORDER BY f.votes DESC)[2] IS NOT DISTINCT FROM max(f.votes) AS tied
FROM registration_frequency f JOIN modal_registration USING (select_model_id)
GROUP BY select_model_id, modal_date
