-- uses: rolling_horizon, modal_registration
SELECT r.* REPLACE (CASE WHEN select_regdate = DATE '1899-12-31'
     THEN modal_date ELSE select_regdate END AS select_regdate)
FROM rolling_horizon r LEFT JOIN modal_registration USING (select_model_id)
