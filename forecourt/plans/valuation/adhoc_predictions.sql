-- uses: typed_requests, trim_rates
SELECT q.*, model_name AS select_model_name, model_price AS select_model_price,
       CASE WHEN province IS NOT NULL THEN model_price * least(0.95e0, greatest(0.05e0,
           base_ratio - per_year * ((select_partition_month - select_regdate) / 365) - per_mile * select_mile))
           END AS fb,
       fb * auction_ratio AS pm
FROM typed_requests q
LEFT JOIN trim_catalog t ON t.id_che300 = select_model_id
LEFT JOIN trim_rates r ON r.id_che300 = CASE
    WHEN select_regdate IS NOT NULL AND select_mile IS NOT NULL AND select_partition_month IS NOT NULL
    THEN select_model_id END
