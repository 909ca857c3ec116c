-- uses: rolling_horizon
SELECT select_model_id, select_regdate, count(*) AS votes FROM rolling_horizon GROUP BY ALL
